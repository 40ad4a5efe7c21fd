"""Generation, cleaning and validation of scenario shock paths."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.draws import seeded_row_hash, normal, uniform
from tailwake.functions.returns import TAIL_THRESHOLD, TRADING_DAYS, is_tail_event
from tailwake.functions.sql import sql_array
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.latest import get_latest_per_key
from tailwake.operators.common.missing import all_not_null
from tailwake.operators.risk.model import STEP_KEYS, filter_valid_steps

DEFAULT_SEED = 42
N_SECTORS = 10
_BLOCK_STEPS = 256


@dataclass(frozen=True)
class Normal:
    """Normal distribution with mean 0."""

    scale: float

    def draw(self, key: Column, name: str) -> Column:
        return normal(key, name) * self.scale


@dataclass(frozen=True)
class HalfNormal:
    """Distribution of the absolute value of a zero-mean normal variable."""

    scale: float

    def draw(self, key: Column, name: str) -> Column:
        return F.abs(normal(key, name)) * self.scale


@dataclass(frozen=True)
class Categorical:
    """Discrete uniform distribution over the integers 0 to ``count - 1``."""

    count: int

    def draw(self, key: Column, name: str) -> Column:
        return F.floor(uniform(key, name) * self.count).cast("int")


@dataclass(frozen=True)
class Correlated:
    """A multiple of an existing column plus Gaussian noise."""

    source: str
    slope: float
    scale: float

    def draw(self, key: Column, name: str) -> Column:
        return F.col(self.source) * self.slope + normal(key, name) * self.scale


Factor = Normal | HalfNormal | Categorical | Correlated

# Distributions of the six factor shocks for one trading day.
DAILY_FACTORS: Mapping[str, Factor] = {
    "market_shock": Normal(0.02),
    "rate_shock": Normal(0.005),
    "vol_shock": HalfNormal(0.03),
    "sector_shock_idx": Categorical(N_SECTORS),
    "credit_spread_shock": Correlated("market_shock", slope=-0.5, scale=0.003),
    "momentum_factor": Normal(0.01),
}


def expand_steps(df: DataFrame, n_steps: int = TRADING_DAYS) -> DataFrame:
    """Explode each row into one row per ``time_step`` from 0 to ``n_steps - 1``."""
    if n_steps < 1:
        raise ValueError(f"n_steps must be positive, not {n_steps}")
    return df.selectExpr("*", f"explode(sequence(0L, {n_steps - 1}L)) AS time_step")


def add_shocks(
    df: DataFrame,
    keys: Sequence[str] = STEP_KEYS,
    seed: int = DEFAULT_SEED,
    factors: Mapping[str, Factor] = DAILY_FACTORS,
) -> DataFrame:
    """Add one column per factor. Samples depend only on the seed, column name and row keys."""
    df = df.withColumn("_draw_key", seeded_row_hash(seed, keys))
    for name, factor in factors.items():
        df = df.withColumn(name, factor.draw(F.col("_draw_key"), name))
    return df.drop("_draw_key")


def flag_tail_events(
    df: DataFrame, column: str = "market_shock", threshold: float = TAIL_THRESHOLD
) -> DataFrame:
    """Add ``tail_event_flag``, true when the absolute shock strictly exceeds the threshold."""
    return df.withColumn("tail_event_flag", is_tail_event(column, threshold))


def step_block_id() -> Column:
    """Return a block ID for consecutive steps, which bounds group size for long scenarios."""
    return F.expr(f"time_step div {_BLOCK_STEPS} AS _block")


def deduplicate_steps(shocks: DataFrame) -> DataFrame:
    """Return one row per scenario and step, assuming duplicate rows are identical.

    Grouping steps into blocks removes duplicates map-side, before the shuffle. It also keeps each
    block in one partition, so downstream per-scenario aggregations shuffle very little data.
    """
    step = F.struct(*(name for name in shocks.columns if name != "scenario_id"))
    blocks = shocks.groupBy("scenario_id", step_block_id()).agg(
        F.collect_set(step).alias("_steps")
    )
    return blocks.select("scenario_id", F.inline_outer("_steps"))


def get_valid_distinct_steps(shocks: DataFrame) -> DataFrame:
    """Filter out steps that cannot be valued and deduplicate the rest."""
    return deduplicate_steps(filter_valid_steps(shocks))


def apply_shock_revisions(shocks: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the paths of revised scenarios, with the latest revision applied to each step."""
    revised_ids = revisions.select("scenario_id").distinct()
    affected_shocks = join_per_group(shocks, revised_ids, ["scenario_id"], "left_semi")
    # Original rows have a null revision_id, which sorts before every revision.
    versions = affected_shocks.unionByName(revisions, allowMissingColumns=True)
    latest = get_latest_per_key(versions, STEP_KEYS, ["revision_id"])
    return latest.filter("withdrawn IS NOT true").select(shocks.columns)


def compute_shock_coverage(
    scenarios: DataFrame, shocks: DataFrame, n_steps: int = TRADING_DAYS
) -> DataFrame:
    """Return every scenario and step, with ``has_shock`` indicating whether a shock was received.

    Each scenario's received steps are packed into a bitmap of 64-bit words before the join, so the
    full scenario-by-step grid is never shuffled.
    """
    word_exprs = (
        f"bit_or(if(time_step div 64 = {word_idx}, shiftleft(1L, int(time_step % 64)), 0))"
        for word_idx in range((n_steps + 63) // 64)
    )
    bitmaps = shocks.groupBy("scenario_id").agg(
        F.expr(f"{sql_array(word_exprs)} AS _words")
    )
    step_bit = "getbit(_words[int(time_step div 64)], int(time_step % 64))"
    return expand_steps(
        scenarios.join(bitmaps, "scenario_id", "left"), n_steps
    ).selectExpr(
        *STEP_KEYS,
        *(name for name in scenarios.columns if name != "scenario_id"),
        f"{step_bit} <=> 1 AS has_shock",
    )


def audit_shocks(
    shocks: DataFrame,
    scenarios: DataFrame,
    n_steps: int = TRADING_DAYS,
    n_sectors: int = N_SECTORS,
) -> DataFrame:
    """Count duplicate, missing, extra, incomplete and out-of-range steps per scenario."""
    # Count distinct steps with 64-bit bitmaps so that only partial aggregates are shuffled.
    step_mask = F.expr("shiftleft(1L, int(time_step % 64))")
    conditions = {
        "n_steps": F.lit(True),
        "n_extra": F.col("time_step") >= n_steps,
        "n_incomplete": ~all_not_null(list(DAILY_FACTORS)),
        "n_bad_sector": ~F.col("sector_shock_idx").between(0, n_sectors - 1),
    }
    block_counts = shocks.groupBy("scenario_id", F.expr("time_step div 64")).agg(
        F.count("*").alias("n_rows"),
        *(
            F.bit_count(F.bit_or(F.when(condition, step_mask))).alias(name)
            for name, condition in conditions.items()
        ),
    )
    count_cols = ["n_rows", *conditions]
    scenario_counts = block_counts.groupBy("scenario_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    audit = (
        scenarios.selectExpr("scenario_id", "true AS in_catalogue")
        .join(scenario_counts, "scenario_id", "full")
        .fillna({"in_catalogue": False, **dict.fromkeys(count_cols, 0)})
        .selectExpr(
            "scenario_id",
            "in_catalogue",
            "n_rows",
            "n_steps",
            "n_rows - n_steps AS n_repeats",
            f"{n_steps} - (n_steps - n_extra) AS n_missing",
            "n_extra",
            "n_incomplete",
            "n_bad_sector",
        )
    )
    error_count_expr = "n_repeats + n_missing + n_extra + n_incomplete + n_bad_sector"
    return audit.selectExpr("*", f"in_catalogue AND {error_count_expr} = 0 AS is_clean")
