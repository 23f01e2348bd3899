"""Validate load requests and select the ones to run."""

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import case_when
from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import hash_join, lookup_join
from shiftsignal.functions.text import is_blank, literal, is_in
from shiftsignal.schemas import BATCH_KEY, CLIENT_KEY
from shiftsignal.sources.csv_files import file_sizes

ENTRY_POINTS = ("v1", "v2", "upload")

# Rejection reasons in order of precedence; the first match becomes the request's status.
REJECTION_RULES = {
    "missing_client": is_blank("client_id"),
    "unknown_entry": f"NOT {is_in('entry_point', ENTRY_POINTS)}",
    "two_sources": "csv_path IS NOT NULL AND batch_id IS NOT NULL",
    "no_source": "csv_path IS NULL AND NOT (entry_point = 'v2' AND batch_id IS NOT NULL)",
    "empty_source": "source_rows = 0",
    "batch_consumed": "request_id > consumed_by",
}


def summarize_staged_batches(staging: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each staged batch's row count and consumer: its client's first request for it."""
    batch_requests = requests.where(
        f"entry_point = 'v2' AND csv_path IS NULL AND NOT {is_blank('client_id')}"
    )
    batch_sizes = aggregate(staging, BATCH_KEY, staged_rows="count(*)")
    return hash_join(
        batch_sizes,
        aggregate(batch_requests, BATCH_KEY, consumed_by="min(request_id)"),
        BATCH_KEY,
        "left",
    )


def validate_requests(
    requests: DataFrame, lines: DataFrame, staging: DataFrame
) -> DataFrame:
    """Add ``status`` (``ok`` or rejection reason), ``source_rows`` and the file's ``first_line_id``."""
    df = requests
    for source_stats, join_keys in (
        (file_sizes(lines), ["csv_path"]),
        (summarize_staged_batches(staging, requests), BATCH_KEY),
    ):
        df = lookup_join(df, source_stats, join_keys, "left", spread_by="request_id")
    df = with_columns(
        df, source_rows="coalesce(file_lines, 0) + coalesce(staged_rows, 0)"
    )
    status = case_when(
        ((condition, literal(reason)) for reason, condition in REJECTION_RULES.items()),
        "'ok'",
    )
    return project(df, *requests.columns, "first_line_id", "source_rows", status=status)


def get_latest_accepted_requests(
    validated_df: DataFrame, order_by: str = "request_id"
) -> DataFrame:
    """Return the latest accepted request for each client.

    Every load overwrites the client's data, so only this request affects the result.
    """
    accepted_df = validated_df.where("status = 'ok'")
    latest_expr = f"max_by(struct({', '.join(validated_df.columns)}), {order_by})"
    return aggregate(accepted_df, CLIENT_KEY, request=latest_expr).select("request.*")


def with_final_flag(validated_df: DataFrame) -> DataFrame:
    """Add ``is_final``: whether the request produces its client's final snapshot."""
    latest_requests = aggregate(
        validated_df.where("status = 'ok'"), CLIENT_KEY, request_id="max(request_id)"
    )
    final_flags = project(latest_requests, "request_id", is_final="true")
    return with_columns(
        hash_join(validated_df, final_flags, ["request_id"], "left"),
        is_final="is_final IS NOT NULL",
    )


def with_upload_batch_ids(requests: DataFrame) -> DataFrame:
    """Assign each upload a deterministic batch ID, so a retry stages the same batch."""
    digest = "md5(concat_ws('|', string(request_id), client_id, csv_path))"
    uuid_expr = (
        f"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
    )
    return with_columns(
        requests, batch_id=f"if(entry_point = 'upload', {uuid_expr}, batch_id)"
    )


def get_batch_date_hints(requests: DataFrame) -> DataFrame:
    """Return each batch's ``date_hint`` from the first request referencing it, accepted or not."""
    batch_requests = requests.where("client_id IS NOT NULL AND batch_id IS NOT NULL")
    return aggregate(
        batch_requests, BATCH_KEY, date_hint="min_by(date_hint, request_id)"
    )
