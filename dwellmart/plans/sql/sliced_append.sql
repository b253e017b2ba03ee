-- uses: distinct_records
WITH runs AS (
    SELECT run_ts, count(*) // 20 + 1 AS n_slices, list(record_id ORDER BY search_id, page_no, pos, record_id) AS ids
    FROM distinct_records
    GROUP BY run_ts
), slices AS (
    SELECT run_ts, slice_no, n_slices, ids[slice_no * 20 - 19:slice_no * 20] AS ids
    FROM runs, generate_series(1, n_slices) AS _(slice_no)
)
SELECT run_ts, slice_no, n_slices, len(ids) AS n_rows, ids[1] AS first_record_id, ids[-1] AS last_record_id FROM slices
