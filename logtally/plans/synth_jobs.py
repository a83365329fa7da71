"""Jobs over the log simulator's ``generator_settings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import synth as G
from logtally.sources.tables import read_table


def _settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.validate_settings(read_table(spark, tables_dir, "generator_settings"))


def validate_generator_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parameter set with its defaults applied, whether it is valid, and its row count."""
    return _settings(spark, tables_dir).select(
        "setting_id", "valid", "min_len", "len_span", "frequency", "seed", "period_ms", "pattern", "n")


def settings_level_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each level that every valid setting's probability ranges imply."""
    return G.level_mix(_settings(spark, tables_dir).where(F.col("valid")))


def generate_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable synthetic record table for every valid setting with a seed and a
    generable pattern: setting_id, id, ts, level, message, injected."""
    s = _settings(spark, tables_dir)
    usable = s.where(F.col("valid") & F.col("seed").isNotNull() & F.col("pattern").rlike(G.GENERABLE))
    return G.generate(usable)
