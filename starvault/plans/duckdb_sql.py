"""DuckDB reference queries that the tests compare with the end-to-end pipeline results."""

from starvault.marts.duckdb_sql import CUSTOMER_SPEND, TRANSACTIONS
from starvault.schemas import ENTITIES, VAULT_TABLES, Entity
from starvault.staging.duckdb_sql import ACCEPTED_SALES, REJECTED_LINES, with_keys_sql
from starvault.vault.duckdb_sql import VAULT_ROWS, VERSIONS_SQL, build_post_load_query

CUSTOMER_SPEND_AFTER_EXPORTS = build_post_load_query(
    CUSTOMER_SPEND, with_keys_sql(f"({ACCEPTED_SALES})")
)
BACKFILLED_TRANSACTIONS = build_post_load_query(TRANSACTIONS, from_nothing=True)
LOADED_VAULT_ROWS = build_post_load_query(VAULT_ROWS)

_TABLE_NAMES = [table.name for table in VAULT_TABLES]


def _count_delta_sql(condition: str) -> str:
    count_template = (
        "(SELECT count(*) FROM {} row WHERE row.table_name = run.table_name AND {})"
    )
    return f"{count_template.format('after', condition)} - {count_template.format('before', condition)}"


_INSERTED = _count_delta_sql("row.load_date = run.load_date")
_CLOSED = _count_delta_sql("NOT row.is_actived AND row.end_date = run.load_date")

LOAD_LOG = f"""
    WITH before AS ({VAULT_ROWS}), after AS ({LOADED_VAULT_ROWS}),
    stored AS (
        SELECT table_name, count(*) AS total, count(*) FILTER (is_actived IS NOT false) AS active
        FROM before GROUP BY ALL
    ), log AS (
        SELECT *, {_INSERTED} AS inserted_rows, {_CLOSED} AS closed_rows
        FROM (SELECT DISTINCT unnest({_TABLE_NAMES}) AS table_name, load_date FROM etl_sale_data) run
    )
    SELECT log.*, (coalesce(total, 0) + sum(inserted_rows) OVER so_far)::BIGINT AS total_rows,
           (coalesce(active, 0) + sum(inserted_rows - closed_rows) OVER so_far)::BIGINT AS active_rows
    FROM log LEFT JOIN stored USING (table_name)
    WINDOW so_far AS (PARTITION BY table_name ORDER BY load_date)
"""

_LATEST_LOAD_DATE = "(SELECT max(load_date) FROM etl_sale_data)"
_WITH_RERUN = f"""(
    SELECT * FROM etl_sale_data UNION ALL
    SELECT * REPLACE (load_date + INTERVAL 30 MINUTE AS load_date)
    FROM etl_sale_data WHERE load_date = {_LATEST_LOAD_DATE}
)"""

RERUN_CHURN = f"""
    WITH before AS ({LOADED_VAULT_ROWS}), after AS ({build_post_load_query(VAULT_ROWS, with_keys_sql(_WITH_RERUN))}),
    changed AS (SELECT * FROM after EXCEPT ALL SELECT * FROM before)
    SELECT table_name, {_INSERTED} AS inserted_rows, {_CLOSED} AS closed_rows,
           (SELECT count(DISTINCT hash_key) FROM changed WHERE table_name = run.table_name) AS changed_keys,
           (SELECT count(*) FROM after WHERE table_name = run.table_name) AS total_rows
    FROM (SELECT unnest({_TABLE_NAMES}) AS table_name, {_LATEST_LOAD_DATE} + INTERVAL 30 MINUTE AS load_date) run
"""

_RESTORE_TO = "TIMESTAMP '2024-11-01 02:00:14'"

RESTORED_VAULT_ROWS = f"""
    SELECT * REPLACE (if(end_date > {_RESTORE_TO}, true, is_actived) AS is_actived,
                      if(end_date > {_RESTORE_TO}, NULL, end_date) AS end_date)
    FROM ({VAULT_ROWS}) WHERE load_date <= {_RESTORE_TO}
"""


def _replayed_rows_sql(entity: Entity) -> str:
    key = entity.key
    close_on = entity.close_on
    hub = entity.hub.name
    satellite = entity.satellite.name
    return f"""(
        WITH keyed AS (
            SELECT * FROM fixes WHERE NOT EXISTS (
                SELECT 1 FROM (SELECT * FROM accepted UNION ALL SELECT * FROM fixes) later
                WHERE later.{close_on} = fixes.{close_on} AND later.load_date > fixes.load_date)
        ), sent AS ({VERSIONS_SQL[entity]}),
        closing AS (SELECT * FROM sent ANTI JOIN accepted USING ({close_on}, load_date)),
        active AS (
            SELECT *, EXISTS (SELECT 1 FROM closing
                              WHERE closing.{close_on} = old.{close_on} AND closing.hash_diff <> old.hash_diff) AS closed
            FROM {satellite} old WHERE is_actived
        )
        SELECT '{satellite}' AS table_name, {key} AS hash_key, load_date, hash_diff,
               false AS is_actived, stamp AS end_date
        FROM active, replay WHERE closed
        UNION ALL
        SELECT '{satellite}', {key}, (SELECT stamp FROM replay), hash_diff, true, NULL
        FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM sent) version
        ANTI JOIN (SELECT * FROM active WHERE NOT closed) USING ({key}, hash_diff)
        UNION ALL
        SELECT DISTINCT '{hub}', {key}, stamp, NULL, NULL, NULL
        FROM fixes, replay WHERE {key} NOT IN (SELECT {key} FROM {hub}))"""


_KEYED_EXPORTS = with_keys_sql(f"({ACCEPTED_SALES})")

REPLAYED_VAULT_ROWS = build_post_load_query(
    f"""
    WITH accepted AS ({_KEYED_EXPORTS}), corrected AS (
        SELECT file_name, line_no, load_date, correction.line_text
        FROM ({REJECTED_LINES}) JOIN corrected_lines correction USING (file_name, line_no)
        QUALIFY 1 = row_number() OVER (PARTITION BY file_name, line_no
                                       ORDER BY corrected_at DESC, correction.line_text DESC)
    ), fixes AS (WITH export_lines AS (SELECT * FROM corrected) {_KEYED_EXPORTS}),
    replay AS (
        SELECT greatest((SELECT max(load_date) FROM export_lines),
                        (SELECT max(corrected_at) FROM corrected_lines)) + INTERVAL 30 MINUTE AS stamp
    )
    {" UNION ALL ".join(map(_replayed_rows_sql, ENTITIES))}
    """,
    _KEYED_EXPORTS,
)
