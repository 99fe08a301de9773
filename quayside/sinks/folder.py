"""Tables stored as Parquet files in a folder, with all-or-nothing loads.

Layout of a table at ``path``::

    path/base-000000000000/data/part-*.parquet      created empty, carries the schema
    path/delta-000000000001-<tag>/data/...          one folder per published append
    path/base-000000000007-<tag>/data/...           an overwrite: hides everything older
    path/_staging-<uuid>/...                        a load being written (hidden)

Readers take the newest ``base`` folder and every ``delta`` folder after it.
A load is written by Spark's executors into a ``_staging-`` folder, which
readers ignore (Spark skips names starting with ``_``), checked, and then
published by **one directory rename**, so a reader sees all of a load or
none of it, and a failed load leaves nothing visible. A load folder may hold
several member tables (for example ``data`` and ``quarantine``) that are
published together by the same rename.

Rename is atomic on HDFS and local file systems; on object stores it is a
copy, so there the table should live on a file system with atomic rename.

Each load takes the next sequence number by creating a file of that name under
``_claims``, which only one writer can do. A load that depends on the table's rows,
such as one whose keys continue after the largest, passes the table's state that it
started from, and is refused if another load was published in the meantime.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.filesystem import Files

DATA = "data"
CLAIMS = "_claims"
_LOAD = re.compile(r"^(base|delta)-(\d{12})(?:-(.*))?$")


class LoadRejected(RuntimeError):
    """A load was refused; nothing of it was published."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


class ConcurrentLoad(RuntimeError):
    """Another load was published while this one was made from the rows before it."""


@dataclass
class StagedLoad:
    """A load written but not yet visible."""

    folder: str
    rows: dict[str, int] = field(default_factory=dict)


class FolderTable:
    """A Parquet folder table with atomic appends and overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = Files(spark)

    # -- layout -------------------------------------------------------------

    def _loads(self) -> list[tuple[str, int, str | None, str]]:
        out = []
        for name in self._files.children(self.path):
            m = _LOAD.match(name)
            if m:
                out.append((m.group(1), int(m.group(2)), m.group(3), name))
        return sorted(out, key=lambda t: t[1])

    def _visible(self) -> list[tuple[str, int, str | None, str]]:
        loads = self._loads()
        bases = [i for i, t in enumerate(loads) if t[0] == "base"]
        return loads[bases[-1] :] if bases else []

    def exists(self) -> bool:
        return any(kind == "base" for kind, *_ in self._loads())

    # -- create and read ----------------------------------------------------

    def create_if_absent(self, schema: StructType) -> bool:
        """Create the empty table with ``schema`` unless it exists; True when created.

        The schema, including field metadata (key, lengths, defaults), is
        stored in the Parquet footer of the first, empty load.
        """
        if self.exists():
            return False
        staged = self.stage({DATA: self.spark.createDataFrame([], schema)})
        try:
            self.publish(staged, kind="base", based_on=())
        except ConcurrentLoad:
            self.discard(staged)
            return False
        return True

    def schema(self, member: str = DATA) -> StructType:
        paths = self._member_paths(member)
        if not paths:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.read.parquet(paths[0]).schema

    def _member_paths(self, member: str) -> list[str]:
        out = []
        # A new base replaces the data. Other members record what loads did, and last.
        for _, _, _, name in self._visible() if member == DATA else self._loads():
            p = f"{self.path}/{name}/{member}"
            if self._files.exists(p):
                out.append(p)
        return out

    def read(self, member: str = DATA, schema: StructType | str | None = None) -> DataFrame:
        """The visible rows of ``member``; for members other than the data, those of all finished loads."""
        paths = self._member_paths(member)
        if schema is None:
            if not paths:
                raise FileNotFoundError(f"no {member} rows at {self.path}")
            schema = self.spark.read.parquet(paths[0]).schema
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- write ---------------------------------------------------------------

    def new_staging_folder(self) -> str:
        return f"{self.path}/_staging-{uuid.uuid4().hex}"

    def stage(self, members: dict[str, DataFrame], folder: str | None = None) -> StagedLoad:
        """Write each member into a hidden staging folder and count what landed.

        The count is read back from the written files, so a task that ran
        twice cannot slip extra rows past the check.
        """
        folder = folder or self.new_staging_folder()
        staged = StagedLoad(folder)
        try:
            for member, df in members.items():
                target = f"{folder}/{member}"
                df.write.mode("errorifexists").parquet(target)
                staged.rows[member] = self.spark.read.parquet(target).count()
        except BaseException:
            self.discard(staged)
            raise
        return staged

    def state(self) -> tuple[str, ...]:
        """The names of all published loads, which tell whether another one was added."""
        return tuple(name for *_, name in self._loads())

    def largest(self, column: str, schema: StructType) -> int | None:
        """The largest value of a whole-numbered column, from the statistics in the files' footers."""
        paths = self._member_paths(DATA)
        if not paths:
            return None
        # Spark takes aggregates from footers in its newer Parquet reader only.
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return session.read.schema(schema).parquet(*paths).agg(F.max(column)).first()[0]

    def _next_sequence(self) -> int:
        # A writer that stopped between its claim and its publish leaves a number unused.
        claimed = [int(name) for name in self._files.names(f"{self.path}/{CLAIMS}") if name.isdigit()]
        return max([-1, *claimed, *(seq for _, seq, *_ in self._loads())]) + 1

    def publish(
        self, staged: StagedLoad, kind: str = "delta", tag: str | None = None, based_on: tuple[str, ...] | None = None
    ) -> str:
        """Make a staged load visible with one rename; returns the load folder name.

        With ``based_on``, a :meth:`state` of the table, :class:`ConcurrentLoad` is raised
        if anything was published since, or is being published now.
        """
        while not self._files.create_new(f"{self.path}/{CLAIMS}/{(seq := self._next_sequence()):012d}"):
            if based_on is not None:
                raise ConcurrentLoad(self.path)
        if based_on is not None and self.state() != based_on:
            raise ConcurrentLoad(self.path)
        name = f"{kind}-{seq:012d}" + (f"-{tag}" if tag else "")
        self._files.rename(staged.folder, f"{self.path}/{name}")
        return name

    def discard(self, staged: StagedLoad) -> None:
        """Remove a staging folder this run wrote."""
        if self._files.exists(staged.folder):
            self._files.delete(staged.folder)

    def append(
        self,
        df: DataFrame,
        tag: str | None = None,
        expected_rows: int | None = None,
        based_on: tuple[str, ...] | None = None,
        check: Callable[[dict[str, int]], None] | None = None,
    ) -> int:
        """Append ``df`` as one all-or-nothing load; returns the rows added."""
        return self.load({DATA: df}, "delta", tag, {DATA: expected_rows}, based_on, check)[DATA]

    def compact(self, schema: StructType | None = None) -> int:
        """Rewrite the visible rows as one new base load, in one step.

        Many small appends leave many small files; readers then open them
        all. The old load folders stay in place (only hidden by the new base).
        """
        state = self.state()
        rows = self.read(schema=schema)
        return self.overwrite(rows, "compact", rows.count(), based_on=state)

    def overwrite(
        self,
        df: DataFrame,
        tag: str | None = None,
        expected_rows: int | None = None,
        based_on: tuple[str, ...] | None = None,
    ) -> int:
        """Replace the table's rows with ``df`` in one step; old rows stay on failure."""
        return self.load({DATA: df}, "base", tag, {DATA: expected_rows}, based_on)[DATA]

    def load(
        self,
        members: dict[str, DataFrame],
        kind: str = "delta",
        tag: str | None = None,
        expected: dict[str, int | None] | None = None,
        based_on: tuple[str, ...] | None = None,
        check: Callable[[dict[str, int]], None] | None = None,
    ) -> dict[str, int]:
        """Stage, check the landed row counts against ``expected``, publish.

        ``check`` is called with the rows that landed before they are published, and
        refuses the load by raising. For ``based_on`` see :meth:`publish`.
        """
        if kind == "base" and self.exists():
            members = members | {DATA: _declared(members[DATA], self.schema())}
        staged = self.stage(members)
        try:
            for member, want in (expected or {}).items():
                if want is not None and staged.rows.get(member) != want:
                    raise LoadRejected("row_count", f"{member}: wrote {staged.rows.get(member)}, expected {want}")
            if check is not None:
                check(staged.rows)
            self.publish(staged, kind=kind, tag=tag, based_on=based_on)
        except BaseException:
            self.discard(staged)
            raise
        return staged.rows


def _declared(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the key, lengths and defaults that ``schema`` declares for its columns."""
    for column in schema:
        if column.metadata and column.name in df.columns:
            df = df.withMetadata(column.name, column.metadata)
    return df


def key_violations(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Keys of ``incoming`` that are NULL, repeated, or already in ``existing``.

    Duplicates are found by a partial aggregate and the overlap by a left
    semi join, so neither gathers rows of one key into a task.
    """
    nulls = incoming.filter(F.col(key).isNull()).select(F.col(key), F.lit("null_key").alias("violation"))
    repeated = (
        incoming.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        .select(key, F.lit("repeated_key").alias("violation"))
    )
    present = (
        incoming.select(key)
        .filter(F.col(key).isNotNull())
        .distinct()
        .join(existing.select(key), key, "left_semi")
        .select(key, F.lit("key_present").alias("violation"))
    )
    return nulls.unionByName(repeated).unionByName(present)


def append_keyed(table: FolderTable, df: DataFrame, key: str = "record_id", tag: str | None = None) -> int:
    """Append ``df`` all or nothing, refusing NULL, repeated or already present keys.

    The check runs on the staged files, which are exactly what would be
    published; on any violation the staging folder is removed and nothing
    becomes visible.
    """
    state = table.state()
    staged = table.stage({DATA: df})
    try:
        landed = table.spark.read.parquet(f"{staged.folder}/{DATA}")
        bad = key_violations(landed, table.read(), key).limit(1).collect()
        if bad:
            raise LoadRejected(bad[0]["violation"], f"{key}={bad[0][key]}")
        table.publish(staged, tag=tag, based_on=state)
    except BaseException:
        table.discard(staged)
        raise
    return staged.rows[DATA]
