"""DataFrame-to-DataFrame operators over records, positions and archives."""

from tidemark.operators.archive_health import (
    archive_duplicates,
    archive_file_stats,
    archive_gaps,
    archive_only_records,
    archive_partition_summary,
    compact_archive,
    compaction_plan,
    merge_into_archive,
    migrate_flat_archive,
    with_file_name,
)
from tidemark.operators.offsets import (
    check_seek_positions,
    ingest_lag,
    resume_flat_by_count,
    resume_offsets,
    resume_offsets_by_count,
    start_positions,
    starting_offsets_json,
)
from tidemark.operators.quality import (
    distinct_keys_approx,
    key_skew_top,
    late_records,
    latest_value_per_key,
    legacy_unsafe_records,
    partition_skew,
    record_quality_summary,
    redelivered_records,
    source_offset_gaps,
    undecodable_records,
    value_length_quantiles_approx,
)
from tidemark.operators.reconcile import reconcile_archive, reconcile_summary
from tidemark.operators.records import (
    archive_records,
    decode_records,
    distinct_records,
    project_records,
    seek,
    seek_by_time,
)

__all__ = [
    "archive_duplicates",
    "archive_file_stats",
    "archive_gaps",
    "archive_only_records",
    "archive_partition_summary",
    "archive_records",
    "check_seek_positions",
    "compact_archive",
    "compaction_plan",
    "decode_records",
    "distinct_keys_approx",
    "distinct_records",
    "ingest_lag",
    "key_skew_top",
    "late_records",
    "latest_value_per_key",
    "legacy_unsafe_records",
    "merge_into_archive",
    "migrate_flat_archive",
    "partition_skew",
    "project_records",
    "reconcile_archive",
    "reconcile_summary",
    "record_quality_summary",
    "redelivered_records",
    "resume_flat_by_count",
    "resume_offsets",
    "resume_offsets_by_count",
    "seek",
    "seek_by_time",
    "source_offset_gaps",
    "start_positions",
    "starting_offsets_json",
    "undecodable_records",
    "value_length_quantiles_approx",
    "with_file_name",
]
