"""Tests for discovering clip files from object keys."""

from framewell.functions.keys import discover_clips
from tests.compare import collect_rows


def collect_discovered_clips(spark, keys, prefix="raw/"):
    listing_df = spark.createDataFrame([(key,) for key in keys], "key string")
    return {
        key: tuple(parts)
        for key, *parts in collect_rows(discover_clips(listing_df, prefix))
    }


def test_clip_key_segments_are_extracted_verbatim(spark):
    expected = {
        "raw/yard/hits/c1.klv": ("yard", "hits", "c1"),
        "raw/yard/brand_new_tier/a.b.klv.klv": ("yard", "brand_new_tier", "a.b.klv"),
        "raw/ 50%2F+[é] /near_misses/.klv": (" 50%2F+[é] ", "near_misses", ""),
    }
    assert collect_discovered_clips(spark, expected) == expected


def test_non_clip_keys_are_filtered_out(spark):
    keys = [
        "raw/yard/hits/c1.ts",
        "raw/yard/hits/c1.KLV",
        "raw/yard/summary.json",
        "raw/yard/c1.klv",
        "raw/yard/hits/deeper/c1.klv",
        "raw//hits/c1.klv",
        "raw/yard/hits/",
        "Raw/yard/hits/c1.klv",
        "old/raw/yard/hits/c1.klv",
    ]
    assert collect_discovered_clips(spark, keys) == {}


def test_prefix_matches_whole_path_segments_only(spark):
    keys = ["in/é/yard/hits/c1.klv", "in/éx/yard/hits/c1.klv", "raw/yard/hits/c1.klv"]
    assert collect_discovered_clips(spark, keys, "in/é") == {
        keys[0]: ("yard", "hits", "c1")
    }
