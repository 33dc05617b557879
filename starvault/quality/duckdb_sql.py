"""What the quality reports return, in plain DuckDB SQL; the tests compare the two."""

from starvault.functions.duckdb_sql import (
    parse_amount,
    round_to_cents,
    normalised,
    parse_quantity,
    sum_amounts,
)
from starvault.schemas import AMOUNT_COLUMNS, ENTITIES, PARENTS, SALE_COLUMNS, Entity
from starvault.staging.duckdb_sql import SALES_WITH_KEYS, with_keys_sql
from starvault.vault.duckdb_sql import DATED_SALES, VERSIONS_SQL

_union = " UNION ALL BY NAME ".join


def _column_profile_sql(column: str) -> str:
    text_measures = f""", count(*) FILTER (trim({column}, ' ') = '') AS blank_count,
        count(DISTINCT {normalised(column)}) AS normalised_count,
        max(length({column}))::INTEGER AS max_length"""
    return f"""
        SELECT load_date, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
               {"" if column in ("phone", "price") else text_measures}
        FROM etl_sale_data GROUP BY load_date
    """


COLUMN_PROFILE = _union(map(_column_profile_sql, SALE_COLUMNS))

AMOUNT_CHECKS = f"""
    WITH typed AS (
        SELECT load_date, hk_store, {round_to_cents("price")}::DECIMAL(28,2) AS price,
               {parse_quantity("quantity")} AS quantity, ({parse_amount("total_amount")})::DECIMAL(28,2) AS total,
               {parse_amount("cost")} AS cost, {parse_amount("profit")} AS profit
        FROM ({SALES_WITH_KEYS})
    ), gaps AS (
        SELECT load_date, hk_store, 'total' AS rule_name, total - price * quantity AS gap FROM typed
        UNION ALL SELECT load_date, hk_store, 'profit', profit - (total - cost) FROM typed
    )
    SELECT load_date, hk_store, rule_name, count(*) FILTER (gap = 0) AS passed_rows,
           count(*) FILTER (gap <> 0) AS failed_rows, count(*) - count(gap) AS unchecked_rows,
           {sum_amounts("abs(gap)")} AS absolute_gap
    FROM gaps GROUP BY ALL
"""

VERSION_CONFLICTS = f"WITH keyed AS ({SALES_WITH_KEYS}) " + _union(
    f"""SELECT '{entity.name}' AS entity, load_date, {entity.close_on} AS match_key,
               count(DISTINCT hash_diff) AS version_count, count(*) AS row_count
        FROM ({VERSIONS_SQL[entity]}) WHERE match_key IS NOT NULL GROUP BY ALL HAVING version_count > 1"""
    for entity in ENTITIES
)

_PAIRS = _union(
    f"""SELECT '{entity.name}' AS entity, coalesce({normalised(entity.id_column)}, '') AS entity_id,
               coalesce({normalised(f"{entity.name}_name")}, '') AS entity_name
        FROM etl_sale_data"""
    for entity in PARENTS
)
KEY_COLLISIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY entity, hash_key) AS pair_count
    FROM (SELECT entity, md5(entity_id || entity_name) AS hash_key, entity_id, entity_name,
                 count(*) AS row_count
          FROM ({_PAIRS}) GROUP BY ALL)
    QUALIFY pair_count > 1
"""

TRANSACTION_DIFF = f"""
    WITH steps AS (
        SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous
        FROM (SELECT DISTINCT load_date FROM etl_sale_data) QUALIFY previous IS NOT NULL
    ), contents AS (
        SELECT load_date AS batch, bk_transaction, list_sort(list(DISTINCT hk_transaction)) AS keys
        FROM ({SALES_WITH_KEYS}) WHERE transaction_id IS NOT NULL GROUP BY ALL
    )
    SELECT load_date, bk_transaction,
           CASE WHEN earlier.keys IS NULL THEN 'added' WHEN later.keys IS NULL THEN 'missing'
                ELSE 'changed' END AS change_type,
           coalesce(len(earlier.keys), 0) AS old_versions, coalesce(len(later.keys), 0) AS new_versions
    FROM (SELECT * FROM steps JOIN contents ON batch = previous) earlier
    FULL JOIN (SELECT * FROM steps JOIN contents ON batch = load_date) later
      USING (load_date, bk_transaction)
    WHERE earlier.keys IS DISTINCT FROM later.keys
"""

RECONCILIATION = f"""
    SELECT load_date, status, count(*) AS row_count, count(DISTINCT hk_transaction) AS key_count,
           {sum_amounts(parse_amount("total_amount"))} AS staged_total
    FROM (SELECT *, CASE
              WHEN hk_transaction IN (SELECT hk_transaction FROM link_transaction) THEN 'known'
              WHEN transaction_id IS NULL THEN 'no_id'
              WHEN bk_transaction IN (SELECT bk_transaction FROM link_transaction) THEN 'amended'
              ELSE 'new' END AS status
          FROM ({SALES_WITH_KEYS}))
    GROUP BY ALL
"""

STALE_PARENTS = f"""
    WITH latest AS (
        SELECT * FROM ({SALES_WITH_KEYS})
        QUALIFY load_date = max(load_date) OVER (PARTITION BY hk_transaction)
    )
""" + _union(
    f"""SELECT DISTINCT hk_transaction, '{entity.name}' AS entity, link.{entity.key} AS linked_key,
               latest.{entity.key} AS staged_key, latest.load_date,
               bool_or(link.{entity.key} = latest.{entity.key}) OVER (PARTITION BY hk_transaction)
                 AS also_confirmed
        FROM latest JOIN link_transaction link USING (hk_transaction)
        QUALIFY linked_key <> staged_key"""
    for entity in PARENTS
)


def _violation_queries(entity: Entity) -> list[tuple[str, str, str]]:
    hub = entity.hub.name
    satellite = entity.satellite.name
    key = entity.key
    numbered = f"(SELECT *, row_number() OVER (ORDER BY {key}, load_date, end_date) AS n FROM {satellite})"
    overlapping = f"""
        SELECT DISTINCT {key} FROM {numbered} a JOIN {numbered} b USING ({key})
        WHERE a.n < b.n AND greatest(a.load_date, b.load_date)
              < coalesce(least(a.end_date, b.end_date), 'infinity')"""
    unknown = f"FROM link_transaction ANTI JOIN {hub} parent USING ({key})"
    return [
        (
            hub,
            "duplicate_key",
            f"SELECT {key} FROM {hub} GROUP BY ALL HAVING count(*) > 1",
        ),
        (hub, "no_satellite", f"FROM {hub} ANTI JOIN {satellite} USING ({key})"),
        *(
            [("link_transaction", f"unknown_{entity.name}", unknown)]
            if entity in PARENTS
            else []
        ),
        (satellite, "orphan", f"FROM {satellite} ANTI JOIN {hub} USING ({key})"),
        (
            satellite,
            "several_active",
            f"SELECT {key} FROM {satellite} WHERE is_actived GROUP BY ALL HAVING count(*) > 1",
        ),
        (
            satellite,
            "flag_mismatch",
            f"FROM {satellite} WHERE is_actived <> (end_date IS NULL)",
        ),
        (
            satellite,
            "ends_before_start",
            f"FROM {satellite} WHERE end_date < load_date",
        ),
        (satellite, "overlap", overlapping),
    ]


INTEGRITY_VIOLATIONS = _union(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS violations FROM ({rows})"
    for entity in ENTITIES
    for table, check, rows in _violation_queries(entity)
)

RENAMES = _union(
    f"""SELECT '{entity.name}' AS entity, {entity.business_key} AS business_key, count(*) AS key_count,
               count(*) FILTER (active) AS active_key_count,
               first({entity.key} ORDER BY load_date, {entity.key}) AS first_key,
               min(load_date) AS first_load_date,
               last({entity.key} ORDER BY load_date, {entity.key}) AS latest_key,
               max(load_date) AS latest_load_date
        FROM (SELECT *, {entity.key} IN (SELECT {entity.key} FROM {entity.satellite.name}
                                         WHERE is_actived) AS active
              FROM {entity.hub.name})
        WHERE business_key IS NOT NULL GROUP BY ALL HAVING key_count > 1"""
    for entity in PARENTS
)

CURRENT_CUSTOMER_RECORDS = """
    SELECT bk_customer, hk_customer, customer_id, customer_name, email, phone, version.load_date,
           count(*) OVER (PARTITION BY bk_customer) AS candidate_rows
    FROM hub_customer JOIN hub_customer_sat_detail version USING (hk_customer)
    WHERE is_actived AND bk_customer IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY bk_customer
        ORDER BY version.load_date DESC, hk_customer DESC, customer_name DESC NULLS LAST,
                 email DESC NULLS LAST, phone DESC NULLS LAST)
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE known AS (
        SELECT * FROM hub_customer_sat_detail SEMI JOIN hub_customer USING (hk_customer)
    ), contacts AS (
        SELECT hk_customer, 'email' AS kind, {normalised("email")} AS trait FROM known
        UNION SELECT hk_customer, 'phone', {normalised("phone")} FROM known
    ), traits AS (
        SELECT * FROM contacts WHERE trait <> '' QUALIFY count(*) OVER (PARTITION BY kind, trait) <= 10
        UNION ALL SELECT hk_customer, 'id', bk_customer FROM hub_customer
    ), links AS (
        SELECT a.hk_customer AS one, b.hk_customer AS other FROM traits a JOIN traits b USING (kind, trait)
    ), reach AS (
        SELECT hk_customer, hk_customer AS member FROM hub_customer
        UNION SELECT hk_customer, other FROM reach JOIN links ON member = one
    )
    SELECT hk_customer, min(member) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

ARRIVAL_LAGS = f"""
    SELECT hk_store, sale_month, count(*) AS sale_count, avg(lag) AS mean_lag_days,
           max(lag)::INTEGER AS max_lag_days, count(*) FILTER (lag <= 16) / count(*) AS share_within_16d,
           count(*) FILTER (lag <= 31) / count(*) AS share_within_31d,
           count(*) FILTER (lag <= 92) / count(*) AS share_within_92d
    FROM (SELECT *, coalesce((SELECT min(link.load_date) FROM link_transaction link
                              WHERE link.bk_transaction = sale.bk_transaction), loaded_at)::DATE
                    - sale_day AS lag
          FROM ({DATED_SALES}) sale)
    GROUP BY ALL
"""

MISSING_SALES = f"""
    WITH checked AS (
        SELECT *, EXISTS (SELECT 1 FROM ({SALES_WITH_KEYS}) staged
                          WHERE staged.bk_transaction = sale.bk_transaction
                            AND staged.load_date = (SELECT max(load_date) FROM etl_sale_data)) AS repeated
        FROM ({DATED_SALES}) sale WHERE bk_transaction IS NOT NULL
    )
    SELECT transaction_id, hk_transaction, hk_store, sale_day, total_amount,
           avg(repeated::INTEGER) OVER (PARTITION BY sale_day) AS repeated_share,
           ((SELECT max(load_date)::DATE FROM etl_sale_data) - sale_day BETWEEN 0 AND 105) IS TRUE
             AS day_covered
    FROM checked QUALIFY NOT repeated
"""


def _restage_sql(rows: str) -> str:
    staged = "SELECT * EXCLUDE (load_date) FROM etl_sale_data WHERE false"
    return with_keys_sql(f"({staged} UNION ALL BY NAME {rows})")


def _amount_formats_sql(money: str) -> str:
    return rf"unnest([regexp_replace({money}::VARCHAR, zeros, '') FOR zeros IN ['$', '0$', '\.00$']])"


_AMOUNT_FORMAT_VARIANTS = f"""
    SELECT version.* REPLACE ({", ".join(f"{name}_text AS {name}" for name in AMOUNT_COLUMNS)})
    FROM link_transaction_sat_detail version,
         {", ".join(f"{_amount_formats_sql(f'version.{name}')} {name}_as({name}_text)" for name in AMOUNT_COLUMNS)}
    UNION ALL BY NAME SELECT * FROM etl_sale_data
"""


def _hash_mismatches_sql(entity: Entity) -> str:
    """Stage the stored rows again; their ``load_date`` carries the stored hashes through."""
    key, is_parent = entity.key, entity in PARENTS
    ids = (
        f"JOIN (SELECT {key}, {entity.id_column} FROM {entity.hub.name}) USING ({key})"
    )
    stored = f"""
        SELECT * EXCLUDE ({key}, load_date),
               struct_pack(opened := load_date, key := {key}, diff := hash_diff) AS load_date
        FROM {entity.satellite.name} {ids if is_parent else ""} WHERE is_actived"""
    same = (
        f"sent.{name} IS NOT DISTINCT FROM again.{name}"
        for name in entity.satellite.columns[:-4]
    )
    explained = f"""EXISTS (
        SELECT 1 FROM (WITH keyed AS ({_restage_sql(_AMOUNT_FORMAT_VARIANTS)}) {VERSIONS_SQL[entity]}) sent
        WHERE sent.hash_diff = again.load_date.diff AND {" AND ".join(same)})"""
    return f"""(
        WITH keyed AS (
            SELECT * REPLACE (own.load_date.key AS {key},
                              struct_insert(own.load_date, expected := own.{key}) AS load_date)
            FROM ({_restage_sql(stored)}) own)
        SELECT '{entity.name}' AS entity, again.load_date.opened AS load_date,
               {key} AS stored_key, again.load_date.expected AS expected_key,
               again.load_date.diff AS stored_hash_diff, hash_diff AS expected_hash_diff,
               CASE WHEN stored_key = expected_key THEN 'new_version'
                    WHEN stored_hash_diff = expected_hash_diff AND {is_parent} THEN 'key_collision'
                    ELSE 'new_key' END AS effect
        FROM ({VERSIONS_SQL[entity]}) again
        WHERE (stored_key <> expected_key OR stored_hash_diff <> expected_hash_diff)
          AND NOT {"false" if is_parent else explained})"""


HASH_MISMATCHES = _union(map(_hash_mismatches_sql, ENTITIES))
