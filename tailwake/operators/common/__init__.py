"""Shared operators designed to handle data skew."""
