"""Explicit schemas for the source tables. Schema inference is never used.

`varchar(n)` records the width declared by the ERP. These columns are read as plain strings, so values that exceed
the width load without truncation and are reported by the data quality checks.
"""

import re
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class TableSchema:
    """A table's column definitions and primary key. Staging enforces neither widths nor keys."""

    declaration: str
    key: tuple[str, ...]

    @cached_property
    def types(self) -> dict[str, str]:
        """The Spark type of every column, in column order."""
        columns = (column.split() for column in self.declaration.split(", "))
        return {
            name: "string" if data_type.startswith("varchar") else data_type
            for name, data_type in columns
        }

    @cached_property
    def widths(self) -> dict[str, int]:
        """The declared width of each varchar column, in characters."""
        return {
            name: int(width)
            for name, width in re.findall(r"(\w+) varchar\((\d+)\)", self.declaration)
        }

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{name} {spark_type}" for name, spark_type in self.types.items()
        )


DOCUMENT_KEY = ("tipodoc", "esanno", "numerodoc")

# Schemas of the ERP's master data tables.
MASTERS = {
    "anagrafe": TableSchema(
        "codice varchar(6), descrizion varchar(50), supragsoc varchar(40), partiva varchar(28), "
        "codfiscale varchar(16), estero tinyint, statocf varchar(1), codnazione varchar(3), codiceiso varchar(2), "
        "localita varchar(40), prov varchar(2), cap varchar(5), indirizzo varchar(50), telefono varchar(16), "
        "email varchar(80), cli_pa tinyint, dtultagg date",
        key=("codice",),
    ),
    "magart": TableSchema(
        "codice varchar(20), descrizion varchar(50), unmisura varchar(2), gruppo varchar(5), classe varchar(5), "
        "classeabc varchar(1), statoart varchar(1), pesounit decimal(18,6), qtaconf decimal(18,6), "
        "ubicazione varchar(6), marca varchar(3), cer varchar(6), timestamp_row timestamp_ntz, username varchar(20)",
        key=("codice",),
    ),
    "lotti": TableSchema(
        "codicearti varchar(20), codice varchar(20), descrizion varchar(40), datascad date, "
        "timestamp_row timestamp_ntz, username varchar(20)",
        key=("codicearti", "codice"),
    ),
    "magana": TableSchema(
        "codice varchar(5), descrizion varchar(50), fiscale tinyint, nonfiscale tinyint, cantiere varchar(12), "
        "vds varchar(11), timestamp_row timestamp_ntz, username varchar(20)",
        key=("codice",),
    ),
    "caumag": TableSchema(
        "codice varchar(5), descrizion varchar(80), magpflag tinyint, magaflag tinyint, clifor smallint, "
        "ppordin varchar(1), ppimpegn varchar(1), pcordin varchar(1), pcimpegn varchar(1), "
        "apordin varchar(1), apimpegn varchar(1), acordin varchar(1), acimpegn varchar(1), "
        "timestamp_row timestamp_ntz, username varchar(40)",
        key=("codice",),
    ),
    "maggrp": TableSchema(
        "codice varchar(5), descrizion varchar(30), livello int", key=("codice",)
    ),
    "magcls": TableSchema(
        "codice varchar(5), descrizion varchar(60), livello int", key=("codice",)
    ),
}

# Schemas of document headers, document lines and stock movements.
TRANSACTIONS = {
    "doctes": TableSchema(
        "tipodoc varchar(2), esanno varchar(4), numerodoc varchar(20), datadoc date, dataconseg date, "
        "codicecf varchar(6), valuta varchar(3), cambio decimal(18,8), eurocambio decimal(18,6)",
        key=DOCUMENT_KEY,
    ),
    "docrig": TableSchema(
        "tipodoc varchar(2), esanno varchar(4), numerodoc varchar(20), numeroriga int, codicearti varchar(20), "
        "magpartenz varchar(5), magarrivo varchar(5), lotto varchar(20), quantita decimal(18,6), "
        "quantitare decimal(18,6), prezzoun decimal(18,8), prezzotot decimal(18,8), scontiv decimal(18,8), "
        "aliiva varchar(3)",
        key=(*DOCUMENT_KEY, "numeroriga"),
    ),
    "magmov": TableSchema(
        "id bigint, datamov date, codicecf varchar(6), codicearti varchar(20), magazzino varchar(5), "
        "codcausale varchar(5), lotto varchar(20), quantita decimal(18,6), quantitare decimal(18,6), "
        "qtaindist decimal(18,6), valore decimal(18,6), ultcosto decimal(18,6), ordin smallint, impegn smallint, "
        "qtacar smallint, qtascar smallint, qtatcar smallint, qtatscar smallint, qtaret smallint",
        key=("id",),
    ),
}

STAGING = MASTERS | TRANSACTIONS

TASKS = "maintenance_tasks"
RULES = "maintenance_rules"
EVENTS = "maintenance_events"
NOTIFICATION_LOG = "maintenance_notification_log"

# Schemas of the maintenance tables.
MAINTENANCE = {
    TASKS: TableSchema(
        "id bigint, title varchar(255), notes_oper string, estimated_minutes int, department_id bigint, "
        "area_label varchar(120), responsible_operator_id bigint, active tinyint, created_at timestamp_ntz, "
        "updated_at timestamp_ntz",
        key=("id",),
    ),
    RULES: TableSchema(
        "id bigint, task_id bigint, kind string, interval_days int, interval_weeks int, interval_months int, "
        "interval_years int, window_days int, active tinyint, created_at timestamp_ntz",
        key=("id",),
    ),
    EVENTS: TableSchema(
        "id bigint, task_id bigint, done_at timestamp_ntz, done_by_operator_id bigint, notes string",
        key=("id",),
    ),
    NOTIFICATION_LOG: TableSchema(
        "id bigint, task_id bigint, recipient_email varchar(190), sent_at timestamp_ntz, subject varchar(255), "
        "reason varchar(64)",
        key=("id",),
    ),
    "operators": TableSchema(
        "id bigint, first_name string, last_name string, email string", key=("id",)
    ),
    "departments": TableSchema(
        "department_id bigint, department_name string", key=("department_id",)
    ),
}

MAIL_MESSAGES = "mail_messages"
MAIL_TASKS = "mail_message_tasks"
MAIL_OUTCOMES = "mail_outcomes"

# Schemas of the mail relay tables, which are optional in an export.
MAIL = {
    MAIL_MESSAGES: TableSchema(
        "message_id bigint, recipient_email varchar(190), queued_at timestamp_ntz, subject varchar(255)",
        key=("message_id",),
    ),
    MAIL_TASKS: TableSchema(
        "message_id bigint, task_id bigint", key=("message_id", "task_id")
    ),
    MAIL_OUTCOMES: TableSchema(
        "message_id bigint, reported_at timestamp_ntz, delivered boolean, reply string",
        key=("message_id", "reported_at"),
    ),
}

DATABASE_TABLES = STAGING | MAINTENANCE
SCHEMAS = DATABASE_TABLES | MAIL

# Small lookup tables exported together in one file, with `source_table` as the discriminator column.
CODE_FILE = "code_tables"
CODE_TABLES = ("magana", "caumag", "maggrp", "magcls", "departments")
