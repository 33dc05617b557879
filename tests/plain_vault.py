"""Pure-Python reference implementation of the vault load, processing one batch and one row at a time."""

import hashlib
import math
import re
from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

from starvault.schemas import AMOUNT_COLUMNS, ENTITIES, Entity, Table


def _md5(*parts) -> str:
    return hashlib.md5(
        "".join(str(part) for part in parts if part is not None).encode()
    ).hexdigest()


def _normalise_columns(row: dict, *columns: str) -> list[str | None]:
    return [
        None if row[name] is None else row[name].strip(" ").lower() for name in columns
    ]


def _parse_money(price: float | None, precision: int) -> Decimal | None:
    if price is None or not math.isfinite(price) or abs(price) > 10**precision:
        return None
    amount = Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
    return amount if abs(amount) < 10 ** (precision - 2) else None


def _format_money(amount: Decimal | None) -> str | None:
    return None if amount is None else f"{amount.normalize():f}"


def with_keys(row: dict) -> dict:
    keyed_row = dict(row)
    for entity in ENTITIES:
        extra_key_columns = [f"{entity.name}_name"]
        if entity.name == "transaction":
            extra_key_columns = ["quantity", "transaction_date", *AMOUNT_COLUMNS]
        key_parts = _normalise_columns(row, entity.id_column, *extra_key_columns)
        keyed_row[entity.business_key] = (
            None if key_parts[0] is None else _md5(key_parts[0])
        )
        keyed_row[entity.key] = _md5(*key_parts)
    return keyed_row


def _build_version(entity: Entity, row: dict) -> dict | None:
    typed_values = {}
    if entity.name == "customer":
        typed_values["phone"] = None if row["phone"] is None else str(row["phone"])
        hash_inputs = [*_normalise_columns(row, "customer_name", "email"), row["phone"]]
    elif entity.name == "product":
        typed_values["price"] = _parse_money(row["price"], 10)
        hash_inputs = [
            *_normalise_columns(row, "product_name", "category"),
            _format_money(typed_values["price"]),
        ]
    elif entity.name == "store":
        hash_inputs = _normalise_columns(row, "store_name", "location")
    else:
        amounts = {
            name: row[name].strip(" ")
            for name in AMOUNT_COLUMNS
            if row[name] is not None
        }
        if not all(
            re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", text)
            for text in amounts.values()
        ):
            return None
        typed_values = {
            "price": _parse_money(row["price"], 18),
            **{name: Decimal(amounts[name]) for name in amounts},
        }
        hash_inputs = [
            row["transaction_id"],
            row["quantity"],
            _format_money(typed_values["price"]),
        ]
        hash_inputs += [row["transaction_date"], *amounts.values()]
    scd_metadata = {
        "is_actived": True,
        "end_date": None,
        "hash_diff": _md5(row[entity.key], *hash_inputs),
    }
    return {
        name: {**row, **typed_values, **scd_metadata}[name]
        for name in entity.satellite.columns
    }


def apply_scd2_batch(
    existing_rows: list[dict], incoming_rows: Sequence[dict], key: str, close_on: str
) -> None:
    """Merge one batch of versions into a satellite in place, using SCD Type 2 rules."""
    for row in existing_rows:
        for version in incoming_rows:
            is_same_entity = (
                row[close_on] is not None and row[close_on] == version[close_on]
            )
            if (
                row["is_actived"]
                and is_same_entity
                and row["hash_diff"] != version["hash_diff"]
            ):
                row.update(is_actived=False, end_date=version["load_date"])
    active_versions = {
        (row[key], row["hash_diff"]) for row in existing_rows if row["is_actived"]
    }
    distinct_versions = {tuple(version.items()): None for version in incoming_rows}
    existing_rows += [
        row
        for row in map(dict, distinct_versions)
        if (row[key], row["hash_diff"]) not in active_versions
    ]


def load(vault: dict[Table, list[dict]], staged_sales: Sequence[dict]) -> None:
    """Load ``staged_sales`` into the in-memory vault, oldest batch first."""
    for load_date in sorted({row["load_date"] for row in staged_sales}):
        batch = [
            with_keys(row) for row in staged_sales if row["load_date"] == load_date
        ]
        for entity in ENTITIES:
            hub, columns = vault.setdefault(entity.hub, []), entity.hub.columns
            for row in sorted(
                batch, key=lambda row: [(row[c] is not None, row[c]) for c in columns]
            ):
                if all(row[entity.key] != hub_row[entity.key] for hub_row in hub):
                    hub.append({name: row[name] for name in columns})
            incoming_rows = [
                version for row in batch if (version := _build_version(entity, row))
            ]
            apply_scd2_batch(
                vault.setdefault(entity.satellite, []),
                incoming_rows,
                entity.key,
                entity.close_on,
            )


def build_reference_vault(staged_sales: Sequence[dict]) -> dict[Table, list[dict]]:
    """Return the eight tables produced by loading ``staged_sales`` into an empty vault."""
    vault: dict[Table, list[dict]] = {}
    load(vault, staged_sales)
    return vault
