"""Opcode features extracted from contract bytecode, and their statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    length,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from chainsift.domain.contracts import (
    extract_contract_features,
    with_code,
    with_valid_code,
)
from chainsift.domain.messages import extract_record_features
from chainsift.functions.bytecode import (
    OPCODES,
    bytecode_error_reason,
    count_bytes,
    instructions_only,
    opcode_counts,
    explode_by_opcode,
)
from chainsift.functions.times import utc_day
from chainsift.models.clusters import (
    FEATURE_INDICES,
    SCALED_COLUMNS,
    ClusterModel,
    with_scaled_features,
)
from chainsift.models.registry import load_latest_model
from chainsift.schemas import INT, build_struct
from chainsift.sources.folders import materialize, resolve_output_folder
from chainsift.sources.literals import literal_table
from chainsift.sources.sinks import replace_table
from chainsift.sources.tables import Data, resolve_tables

_PERCENTILE_LEVELS = [25, 50, 75, 90, 99]

# The relative rank error of an approximate quantile is at most about 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _count_columns() -> list[Column]:
    return [
        col("counts")[i].alias(f"n_{opcode.lower()}")
        for i, opcode in enumerate(OPCODES)
    ]


def _explode_byte_counts() -> Column:
    return posexplode(count_bytes(col("code"), range(256))).alias(
        "byte_value", "occurrences"
    )


def opcode_features(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Count the model's ten opcodes per registered contract over all bytes, including push data.

    Contracts with missing or invalid bytecode are written to a quarantine table instead. The
    bytecode is read once for both outputs.
    """
    code, bytecode = col("code"), col("bytecode")
    features = materialize(
        with_code(resolve_tables(spark, data)["smart_contracts"]).select(
            "contract_id",
            length(code).alias("code_bytes"),
            opcode_counts(code).alias("counts"),
            when(code.isNull(), bytecode).alias("bytecode"),
            bytecode_error_reason(bytecode, code).alias("reason"),
        )
    )
    is_valid = col("reason").isNull()
    invalid_contracts = features.filter(~is_valid).select(
        "contract_id", "bytecode", "reason"
    )
    replace_table(
        invalid_contracts, resolve_output_folder(spark, output) / "invalid_code"
    )
    return features.filter(is_valid).select(
        "contract_id", "code_bytes", *_count_columns()
    )


def opcode_features_skip_push(spark: SparkSession, data: Data) -> DataFrame:
    """Count the ten opcodes over instructions only, excluding push data bytes."""
    return (
        with_valid_code(resolve_tables(spark, data)["smart_contracts"])
        .withColumn("code", instructions_only(col("code")))
        .withColumn("counts", opcode_counts(col("code")))
        .select("contract_id", length("code").alias("instructions"), *_count_columns())
    )


def opcode_histogram(spark: SparkSession, data: Data) -> DataFrame:
    """Count each byte value in each registered contract's bytecode, omitting zero counts."""
    contracts = with_valid_code(resolve_tables(spark, data)["smart_contracts"])
    return contracts.select("contract_id", _explode_byte_counts()).filter(
        col("occurrences") > 0
    )


def opcode_signal(spark: SparkSession, data: Data) -> DataFrame:
    """Compare the frequency of all 256 byte values in contracts labelled malicious and harmless."""
    is_malicious = col("is_malicious")
    occurrences = col("occurrences")
    labelled = resolve_tables(spark, data)["smart_contracts"].filter(
        is_malicious.isNotNull()
    )
    all_byte_values = literal_table(
        spark, zip(range(256)), build_struct(byte_value=INT)
    )
    return (
        with_valid_code(labelled)
        .select("is_malicious", _explode_byte_counts())
        .unionByName(all_byte_values, allowMissingColumns=True)
        .groupBy("byte_value")
        .agg(
            count_if(is_malicious & (occurrences > 0)).alias("malicious_with"),
            count_if(~is_malicious & (occurrences > 0)).alias("harmless_with"),
            avg(when(is_malicious, occurrences)).alias("malicious_mean"),
            avg(when(~is_malicious, occurrences)).alias("harmless_mean"),
        )
        .withColumn("in_model", col("byte_value").isin(*OPCODES.values()))
    )


def approx_opcode_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Compute approximate quantiles of each opcode count over the registry to show the long tails."""
    probabilities = [level / 100 for level in _PERCENTILE_LEVELS]
    return (
        extract_contract_features(resolve_tables(spark, data)["smart_contracts"])
        .select(explode_by_opcode(n="counts"))
        .groupBy("opcode")
        .agg(
            F.count("*").alias("contracts"),
            percentile_approx("n", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "opcode",
            "contracts",
            posexplode("quantiles").alias("index", "approx_count"),
        )
        .withColumn("percentile_level", lit(_PERCENTILE_LEVELS)[col("index")])
        .select("opcode", "percentile_level", "contracts", "approx_count")
    )


def scaler_stats(spark: SparkSession, data: Data) -> DataFrame:
    """Compute per-opcode count statistics over the valid messages used to fit the scaler."""
    aggregations = {
        "mean_count": avg,
        "feature_std": lambda count: zeroifnull(stddev_samp(count)),
        "min_count": F.min,
        "max_count": F.max,
    }
    stat_arrays = [
        array(*[agg_func(col("counts")[i]) for i in FEATURE_INDICES]).alias(name)
        for name, agg_func in aggregations.items()
    ]
    return (
        extract_record_features(resolve_tables(spark, data)["contract_messages"])
        .agg(F.count("*").alias("training_rows"), *stat_arrays)
        .select(
            "training_rows", explode_by_opcode(**{name: name for name in aggregations})
        )
        .select("opcode", "training_rows", *aggregations)
    )


def scaled_features(spark: SparkSession, data: Data) -> DataFrame:
    """Fit the scaler on the registry and return each contract's scaled opcode counts."""
    contracts = resolve_tables(spark, data)["smart_contracts"]
    features = materialize(extract_contract_features(contracts, "contract_id"))
    stddevs = (zeroifnull(stddev_samp(col("counts")[i])) for i in FEATURE_INDICES)
    scaler = ClusterModel(list(features.agg(*stddevs).first()), centres=[])
    return with_scaled_features(features, scaler.column()).select(
        "contract_id", *SCALED_COLUMNS
    )


def feature_drift_daily(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each opcode count's standard deviation per arrival day with the latest saved scaler's."""
    tables = resolve_tables(spark, data)
    exploded_counts = explode_by_opcode(
        n="counts", expected=lit(load_latest_model(tables["saved_models"]).feature_std)
    )
    return (
        extract_record_features(tables["contract_messages"], "arrived_at")
        .select(utc_day("arrived_at").alias("arrival_day"), exploded_counts)
        .groupBy("arrival_day", "opcode", "expected")
        .agg(
            F.count("*").alias("messages"),
            avg("n").alias("mean_count"),
            stddev_samp("n").alias("day_std"),
        )
        .withColumn("std_ratio", try_divide("day_std", "expected"))
        .drop("expected")
    )
