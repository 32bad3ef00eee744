"""SQL (DuckDB dialect) stating what the key/value table jobs and previews return."""

KV_LOAD_TWICE_SQL = "SELECT key, value FROM kv_pairs UNION ALL SELECT key, value FROM kv_pairs"

KV_SMALL_KEYS_RENDER_SQL = """
SELECT key, 'Key: ' || key || ', Value: ' || coalesce(value, 'null') AS rendered FROM kv_pairs WHERE key < 10"""

KV_JOIN_RECORDS_SQL = """
SELECT r.k::INTEGER AS rec_key, 'val_' || r.k AS rec_value, p.key, p.value
FROM range(1, 101) r(k) JOIN kv_pairs p ON p.key = r.k"""

KV_COPY_PARQUET_TABLE_SQL = "SELECT key, value FROM kv_pairs"

KV_PARTITIONED_READ_SQL = "SELECT value, key FROM kv_pairs WHERE key < 10"

KV_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY key ASC NULLS FIRST, value ASC NULLS FIRST) AS position, key, value FROM kv_pairs"""

KV_TABLE_WORKFLOW_SQL = "SELECT value, key FROM kv_pairs"

PARQUET_PREVIEW_SQL = "SELECT * FROM relay_batches ORDER BY batch_id LIMIT 20"
