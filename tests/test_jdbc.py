"""Statements for a relational database, as text; no database is started."""

from types import SimpleNamespace

from quayside import schemas
from quayside.sinks import jdbc


def test_statements_quote_every_name():
    assert jdbc.publish_statement('units "raw"', "Units_load", ["Area", "year"]) == (
        'INSERT INTO "units ""raw""" ("Area", "year") SELECT "Area", "year" FROM "Units_load"'
    )
    made = jdbc.create_table_ddl("Units", schemas.RAW)
    assert made.startswith('CREATE TABLE IF NOT EXISTS "Units" ("record_id" BIGINT NOT NULL, "anzsic_code" VARCHAR(100)')
    assert made.endswith('PRIMARY KEY ("record_id"))')


def test_rows_go_to_the_table_that_was_created(monkeypatch):
    """The scratch table is written, read, published and dropped under one spelling."""
    said = []

    class Writer:
        def mode(self, _):
            return self

        option = lambda self, *_: self

        def jdbc(self, url, table, properties):
            said.append(table)

    reader = SimpleNamespace(jdbc=lambda url, table, properties: said.append(table) or SimpleNamespace(count=lambda: 3))
    rows = SimpleNamespace(write=Writer(), columns=["a"], sparkSession=SimpleNamespace(read=reader))
    monkeypatch.setattr(jdbc, "execute", lambda spark, url, properties, *statements: said.extend(statements))
    assert jdbc.atomic_load(rows, "url", "Units", {}, 3) == 3
    scratch = said[0]
    assert scratch.startswith('"Units_load_') and said[1] == scratch
    assert said[2] == f'INSERT INTO "Units" ("a") SELECT "a" FROM {scratch}'
    assert said[3] == f"DROP TABLE IF EXISTS {scratch}"
