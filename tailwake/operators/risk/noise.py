"""Idiosyncratic daily noise, sampled and aggregated within the task that processes each step.

A draw depends only on the step key and the instrument id, and only the sums of the draws are
retained. Instruments can therefore be processed in tiles of any size with the same result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.operators.risk.model import COMMON_LOADINGS

TILE_INSTRUMENTS = 100_000

# Coefficient of an instrument's noise in each sum, where ``share`` is 1 / n_positions.
_LINEAR_SUMS = {
    "weighted": "weight",
    "mean": "share",
    **{f"times_{name}": f"share * {name}" for name in COMMON_LOADINGS},
    "times_hit_beta": "if(sector_idx IS NULL, 0, share * sector_beta)",
}
_SUMS = (*_LINEAR_SUMS, "mean_square")
_SUMS_SCHEMA = ", ".join(f"{name} double" for name in _SUMS)
# Sample in small batches of steps so that the draws fit in the CPU cache.
_DRAW_BATCH_SIZE = 32_000
_BLOCK_STEPS = 20_000

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))
_LAST_SHIFT = 31


class NormalSampler:
    """Deterministically generates two standard normal draws per 64-bit key and pair id.

    Buffers are preallocated and reused, as allocating on each call would double the runtime.
    """

    def __init__(self, pair_ids: np.ndarray, max_keys: int):
        self._increments = (pair_ids + 1).astype(np.uint64) * _GAMMA
        self._words = np.empty((2, max_keys, len(pair_ids)), np.uint64)
        self._reals = np.empty((3, max_keys, len(pair_ids)), np.float32)
        self._draws = np.empty((max_keys, 2, len(pair_ids)))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return one row per key, with every pair's first draw followed by every second draw.

        The result is a view of an internal buffer that the next call overwrites.
        """
        bits, shifted = self._words[:, : len(keys)]
        radius, angle, trig = self._reals[:, : len(keys)]
        draws = self._draws[: len(keys)]

        np.add(keys.astype(np.uint64)[:, None], self._increments, out=bits)
        for shift, multiplier in _MIXERS:
            bits ^= np.right_shift(bits, shift, out=shifted)
            bits *= multiplier
        bits ^= np.right_shift(bits, _LAST_SHIFT, out=shifted)

        # Apply Box-Muller to the 32-bit halves of each word. Single precision is sufficient for
        # one draw, and NumPy vectorizes float32 log and sine.
        radius[:] = bits.view(np.uint32)[:, 1::2]
        radius += 0.5
        radius *= 2.0**-32
        np.log(radius, out=radius)
        radius *= -2.0
        np.sqrt(radius, out=radius)
        angle[:] = bits.view(np.int32)[:, ::2]
        angle *= np.pi * 2.0**-31
        for i, trig_func in enumerate((np.cos, np.sin)):
            draws[:, i] = np.multiply(trig_func(angle, out=trig), radius, out=trig)
        return draws.reshape(len(keys), -1)


def with_noise(
    steps: DataFrame,
    step_key: Column,
    positions: DataFrame,
    n_positions: int,
    tile_size: int = TILE_INSTRUMENTS,
) -> DataFrame:
    """Add ``noise``, a struct of each step's noise aggregates over all positions.

    ``weighted`` is the weighted sum, ``mean`` and ``mean_square`` are taken across positions, and
    ``times_<loading>`` is the mean of noise times that loading. If the positions fit in one tile,
    it is sent to every task. Otherwise, tiles are cogrouped with blocks of steps and the partial
    sums are combined.
    """
    coeffs = positions.withColumn("share", F.lit(1 / n_positions)).selectExpr(
        "bigint(instrument_id) AS instrument_id",
        "coalesce(sector_idx, -1) AS sector_idx",
        *(f"noise_vol * {coeff} AS {name}" for name, coeff in _LINEAR_SUMS.items()),
        "noise_vol * noise_vol * share AS mean_square",
    )
    keyed = steps.withColumns(
        {"_key": step_key, "_hit": F.expr("coalesce(sector_shock_idx, -1)")}
    )
    if n_positions > tile_size:
        n_tiles = math.ceil(n_positions / tile_size)
        sums = _sum_tiles(keyed.select("_key", "_hit").distinct(), coeffs, n_tiles)
        return keyed.join(sums, ["_key", "_hit"]).drop("_key", "_hit")

    tile = _Tile(coeffs.toArrow())

    @F.arrow_udf(_SUMS_SCHEMA)
    def sum_noise(keys: pa.Array, shocked_sectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            tile.sums(keys.to_numpy(), shocked_sectors.to_numpy()), _SUMS
        )

    return keyed.withColumn("noise", sum_noise("_key", "_hit")).drop("_key", "_hit")


class _Tile:
    """A batch of instruments aligned with a row of draws. Ids 2k and 2k + 1 map to pair k."""

    def __init__(self, coeffs: pa.Table):
        ids = coeffs["instrument_id"].to_numpy()
        self._pairs, indices = np.unique(ids >> 1, return_inverse=True)
        indices += (ids & 1) * len(self._pairs)
        width = 2 * len(self._pairs)
        self._factors = np.array(
            [np.bincount(indices, coeffs[name], width) for name in _SUMS]
        )
        self._sectors = np.full(width, -1)
        self._sectors[indices] = coeffs["sector_idx"].to_numpy()

    def sums(self, keys: np.ndarray, shocked_sectors: np.ndarray) -> np.ndarray:
        """Return the noise sums, with one row per entry in `_SUMS` and one column per step."""
        *linear_coeffs, sector_coeffs, square_coeffs = self._factors
        batch_size = max(1, _DRAW_BATCH_SIZE // len(square_coeffs))
        sampler = NormalSampler(self._pairs, batch_size)
        sums = np.empty((len(keys), len(_SUMS)))
        for sector in np.unique(shocked_sectors):
            coeffs = np.array(
                [*linear_coeffs, sector_coeffs * (self._sectors == sector)]
            )
            step_indices = np.flatnonzero(shocked_sectors == sector)
            for batch in np.split(
                step_indices, range(batch_size, len(step_indices), batch_size)
            ):
                draws = sampler(keys[batch])
                sums[batch, :-1] = np.vecdot(draws[:, None], coeffs)
                sums[batch, -1] = np.vecdot(np.square(draws, out=draws), square_coeffs)
        return sums.T


def _sum_tiles(steps: DataFrame, coeffs: DataFrame, n_tiles: int) -> DataFrame:
    parallelism = steps.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(steps.count() / _BLOCK_STEPS), parallelism)
    blocks = steps.selectExpr(
        "*",
        f"int(pmod(_key, {n_blocks})) AS block",
        f"explode(sequence(0, {n_tiles - 1})) AS tile",
    )
    tiles = coeffs.selectExpr(
        "*",
        f"explode(sequence(0, {n_blocks - 1})) AS block",
        f"pmod(hash(shiftright(instrument_id, 1)), {n_tiles}) AS tile",
    )
    # Each group is compute-heavy for its size, so the partitions must not be coalesced.
    blocks, tiles = (
        df.repartition(n_blocks * n_tiles, "block", "tile").groupBy("block", "tile")
        for df in (blocks, tiles)
    )
    return (
        blocks.cogroup(tiles)
        .applyInArrow(_sum_tile, f"_key bigint, _hit int, {_SUMS_SCHEMA}")
        .groupBy("_key", "_hit")
        .agg(F.struct(*(F.sum(name).alias(name) for name in _SUMS)).alias("noise"))
    )


def _sum_tile(block: pa.Table, tile: pa.Table) -> pa.Table:
    keys = block["_key"].to_numpy()
    shocked_sectors = block["_hit"].to_numpy()
    sums = (
        _Tile(tile).sums(keys, shocked_sectors)
        if len(tile)
        else np.zeros((len(_SUMS), len(keys)))
    )
    return pa.table([keys, shocked_sectors, *sums], ["_key", "_hit", *_SUMS])
