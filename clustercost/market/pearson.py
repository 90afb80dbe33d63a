"""Pearson correlations for one matrix tile, computed in a task over each pair's common days."""

import numpy as np
import pandas as pd

MIN_DAYS_TO_REPORT = 2
MIN_DAYS_FOR_CORRELATION = 10


def correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Correlate each type in a tile with the types in its ``other_band`` that sort after it."""
    tile = tile.sort_values("instancetype")
    instance_types = tile["instancetype"].to_numpy()
    bands = tile["band"].to_numpy()
    all_days = np.unique(np.concatenate(tile["days"].to_list()))
    prices = np.full((len(tile), len(all_days)), np.nan)
    for row, (days, daily_lows) in enumerate(zip(tile["days"], tile["prices"])):
        prices[row, np.searchsorted(all_days, days)] = daily_lows
    has_price = np.isfinite(prices).astype(float)
    common_days = (has_price @ has_price.T).astype(np.int64)
    pair_mask = np.triu(tile["other_band"].to_numpy()[:, None] == bands, 1)
    correlations = np.full(common_days.shape, np.nan)
    eligible_mask = pair_mask & (common_days >= MIN_DAYS_FOR_CORRELATION)
    for row in np.flatnonzero(eligible_mask.any(axis=1)):
        correlations[row, eligible_mask[row]] = _correlate(
            prices[row], prices[eligible_mask[row]]
        )
    idx_a, idx_b = np.nonzero(pair_mask & (common_days >= MIN_DAYS_TO_REPORT))
    return pd.DataFrame(
        {
            "availabilityzone": tile["availabilityzone"].to_numpy()[idx_a],
            "type_a": instance_types[idx_a],
            "type_b": instance_types[idx_b],
            "common_days": common_days[idx_a, idx_b],
            "correlation": correlations[idx_a, idx_b],
        }
    )


def _correlate(series: np.ndarray, other_series: np.ndarray) -> np.ndarray:
    """Correlate one series with many. Returns NaN (null in Spark) where either is constant."""
    overlap_mask = np.isfinite(series + other_series)
    left, right = (
        _mean_centre(np.where(overlap_mask, side, np.nan))
        for side in (series, other_series)
    )
    denominator = np.sqrt((left * left).sum(axis=1) * (right * right).sum(axis=1))
    return np.clip(
        (left * right).sum(axis=1) / np.where(denominator > 0, denominator, np.nan),
        -1,
        1,
    )


def _mean_centre(prices: np.ndarray) -> np.ndarray:
    # Subtract the minimum first so constant rows are exactly 0; the mean can have rounding error.
    shifted = prices - np.nanmin(prices, axis=1, keepdims=True)
    return np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))
