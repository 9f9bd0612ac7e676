"""Stream-stream join of predictions with subsequent account reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from holdfast.functions.times import follows_within
from holdfast.history import HORIZON_DAYS, filter_valid_labels, filter_valid_reviews
from holdfast.schema import INT, KEY, PREDICTION, STRING, TIMESTAMP_NTZ, struct
from holdfast.session import DEFAULT_SETTINGS, default_settings
from holdfast.streaming.plumbing import MAX_DELAY_DAYS, StreamRun, first_copies

MATCH_SCHEMA = struct(
    customerid=STRING,
    run_ts=TIMESTAMP_NTZ,
    prediction=INT,
    observed_at=TIMESTAMP_NTZ,
    churned=INT,
    is_correct=BooleanType(),
)

# The number of tasks across which one account's reviews for a single day are distributed.
N_BUCKETS = 8

_SLOT_KEYS = [KEY, "bucket", "review_day"]
# Slots are hash-partitioned, so a few large ones would often collide. Many small ones reduce skew.
_SLOTS_PER_BUCKET = 8

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# All state stores on an executor share one memory budget. Changelog checkpointing stays disabled
# because idle stores would retain their write buffers and starve active stores of memory.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: DEFAULT_SETTINGS[_STATE_STORE_PROVIDER_KEY],
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def match_outcomes(
    runs_df: DataFrame,
    reviews_df: DataFrame,
    path: str,
    run: StreamRun,
    n_buckets: int = N_BUCKETS,
) -> StreamingQuery:
    """Append one row per prediction and on-time review of the same customer within the horizon.

    Runs must arrive in `run_ts` order and reviews in `reported_at` order. The slower stream sets
    the watermark, so their relative speed does not matter, and state is evicted on both sides.

    Both streams are deduplicated before the join. Each account's reviews are salted into slots by
    date and timestamp hash, so an account that becomes a hot key is spread across `n_buckets`
    tasks. Each prediction is buffered in state once and replicated only to slots that receive a
    review. State is keyed by slot, so `n_buckets` is fixed when the query first starts. State is
    stored in RocksDB on executor disks unless the session configures a state store provider.
    """
    spark = runs_df.sparkSession
    n_buckets = run.pinned(spark, "n_buckets", lambda: n_buckets)
    observed_at = col("observed_at")
    run_ts = col("run_ts")
    on_time_df = (
        filter_valid_reviews(reviews_df)
        .filter(follows_within(col("reported_at"), observed_at, MAX_DELAY_DAYS))
        .select(KEY, "observed_at", "churned")
        .withColumn("observed_on", observed_at.cast("date"))
        .withColumn("bucket", pmod(F.hash(observed_at), n_buckets * _SLOTS_PER_BUCKET))
    )
    outcomes_df = first_copies(on_time_df, "observed_on", MAX_DELAY_DAYS, "review_day")
    matches_df = (
        _predictions_by_slot(runs_df, on_time_df)
        .join(outcomes_df, _SLOT_KEYS)
        .filter(
            (observed_at != run_ts) & follows_within(observed_at, run_ts, HORIZON_DAYS)
        )
        .withColumn("is_correct", col(PREDICTION) == col("churned"))
        .select(*MATCH_SCHEMA.names)
    )
    with default_settings(
        spark,
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_SETTINGS,
    ):
        return run.append_files(matches_df, "outcome_matches", path)


def _predictions_by_slot(runs_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Replicate each distinct prediction to every slot of its account with a candidate review.

    Reviews are deduplicated by slot, so only one row per slot reaches an account's join task.
    """
    labels_df = filter_valid_labels(runs_df).select(KEY, "run_ts", PREDICTION)
    predictions_df = first_copies(labels_df, "run_ts", 0, "run_time")
    review_keys_df = reviews_df.select(KEY, "bucket", "observed_on")
    slots_df = first_copies(review_keys_df, "observed_on", MAX_DELAY_DAYS, "review_day")
    # These bounds on the watermarked columns also drive state eviction; they allow a day of slack.
    time_range_condition = expr(
        "review_day >= run_time - INTERVAL 2 DAYS"
        f" AND review_day <= run_time + INTERVAL {HORIZON_DAYS + 1} DAYS"
    )
    return predictions_df.join(
        slots_df, [predictions_df[KEY] == slots_df[KEY], time_range_condition]
    ).select(predictions_df[KEY], "bucket", "review_day", "run_ts", PREDICTION)
