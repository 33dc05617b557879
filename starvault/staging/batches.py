"""Track which batches each table has loaded. A batch is the set of rows sharing a ``load_date``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from starvault.functions.values import instant_sql
from starvault.schemas import Table
from starvault.sources.warehouse import Snapshot, Transaction


class LateBatchError(ValueError):
    """Raised when a batch arrives after a newer one was loaded; applying it would rewrite history."""


def get_batch_dates(df: DataFrame) -> list[datetime]:
    """Return the distinct load dates, oldest first. Collects one value per batch, whatever its size."""
    return sorted(row.load_date for row in df.select("load_date").distinct().collect())


def filter_batches(df: DataFrame, load_dates: Sequence[datetime]) -> DataFrame:
    return df.filter(f"load_date IN ({', '.join(map(instant_sql, load_dates))})")


def get_completed_batches(snapshot: Snapshot, table: Table) -> list[datetime]:
    """Return the load dates already applied to ``table``, oldest first."""
    return [
        datetime.fromisoformat(text)
        for text in snapshot.properties.get(_batch_log_key(table), [])
    ]


def get_pending_batches(
    snapshot: Snapshot, table: Table, load_dates: Sequence[datetime]
) -> list[datetime]:
    """Return the ``load_dates`` not yet applied to ``table``, oldest first."""
    completed = get_completed_batches(snapshot, table)
    pending = sorted(set(load_dates) - set(completed))
    if pending and completed and pending[0] < completed[-1]:
        raise LateBatchError(
            f"batch {pending[0]} is older than batch {completed[-1]}, which {table.name} already holds;"
            " load its rows under a later load time"
        )
    return pending


def mark_batches_completed(
    txn: Transaction, table: Table, load_dates: Sequence[datetime]
) -> None:
    """Mark the batches as completed in the same commit as the rows they produced."""
    completed = [*get_completed_batches(txn, table), *load_dates]
    txn.properties[_batch_log_key(table)] = [
        load_date.isoformat() for load_date in completed
    ]


def reset_batches(txn: Transaction, table: Table, after: datetime) -> None:
    """Remove batches later than ``after`` from the batch log so that they can be reloaded."""
    if completed := get_completed_batches(txn, table):
        txn.properties[_batch_log_key(table)] = [
            date.isoformat() for date in completed if date <= after
        ]


def _batch_log_key(table: Table) -> str:
    return f"batches:{table.name}"
