"""Processing and analytics for shipment messages and status reports."""
