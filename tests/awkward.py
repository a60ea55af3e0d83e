"""Small source tables covering edge cases. All names, addresses and numbers are synthetic test data.

They contain nulls in nullable columns, exact duplicates, spelling variants of codes, unknown codes and boundary values.
Keys are skewed: one article, customer, document, task and address each account for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from plantbook.functions.recurrence import RULE_KINDS
from plantbook.sources.schemas import (
    EVENTS,
    MAIL_MESSAGES,
    MAIL_OUTCOMES,
    MAIL_TASKS,
    NOTIFICATION_LOG,
    RULES,
    TASKS,
)

_EDGE_DAYS = (
    "1899-12-30 2014-12-31 2015-01-01 2024-02-29 2024-11-30 2024-12-01 2025-09-01 2025-09-02 2025-11-30 "
    "2025-12-01 2025-12-31 2026-01-01 2035-12-31 2036-01-01 0001-01-01 1582-10-10 9999-12-31"
).split()
_EDGE_TIMES = (
    "2024-01-31T08:00 2024-02-29T08:00 2024-03-31T02:30 2025-01-01T00:00 2025-01-01T08:00 2025-03-23T02:30 "
    "2025-03-30T02:30 2025-06-01T00:00 2025-10-26T02:30 2025-10-31T23:59:59.500000 2025-11-01T00:00 "
    "2025-11-01T08:00 2025-11-17T08:00 2025-11-24T07:59:59 2025-11-24T08:00 2025-11-24T08:00:00.000001 "
    "2025-12-01T00:00 2025-12-01T08:00 2025-12-01T08:00:01 2026-01-01T23:00 2026-01-31T08:00 2026-06-01T00:00 "
    "1969-12-31T23:59:59.500000 9999-12-20T23:59:59"
).split()
_ADDRESSES = [
    *(
        "capo@example.com",
        "capo@example.com",
        "CAPO@example.com",
        "  rossi@example.com\t\r\n",
        " ",
        "",
    ),
    *(
        "a@example.com, ,A@example.com,à@example.com",
        "via@example.INVALID",
        "x@example.invalid,y@example.com",
        None,
    ),
]
_DESCRIPTIONS = ["Vite inox", "DADO", "tubo è", ""]
_TITLES = [
    "Ingrassare",
    "ingrassare ",
    "INGRASSARÉ",
    "<b> & 'x' \"y\"",
    "Zeta",
    "alfa",
    "～",
    "\U0001f527",
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    tables = generator.staging() | generator.maintenance()
    return tables | generator.mail(len(tables[TASKS]))


class _TableGenerator(random.Random):
    def hot(self, options):
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def respell(self, code):
        variants = [
            code.lower(),
            code + "  ",
            code.replace("È", "E"),
            code.replace("È", "è"),
            " " + code,
        ]
        return self.choice(variants) if self.random() < 0.15 else code

    def use(self, codes):
        return (
            self.choice(["", " ", "ZZZZZZZ", "zzzzzzz"])
            if self.random() < 0.05
            else self.respell(self.hot(codes))
        )

    def day(self):
        if self.random() < 0.3:
            return self.choice(_EDGE_DAYS)
        return date(2025, 11, 30) - timedelta(13 * self.randrange(60))

    def moment(self):
        if self.random() < 0.25:
            return self.choice(_EDGE_TIMES)
        return datetime(2025, 11, 28, 8) - timedelta(
            days=self.randrange(400), seconds=self.choice([-1, 0, 0, 1, 9000])
        )

    def amount(self, scale):
        multiplier = self.choice([0, -1, 1, 1, 1, 1, 1, 30])
        return Decimal(
            multiplier * self.randrange(10**scale, 3 * 10**scale)
        ).scaleb(-scale)

    def spoiled(self, rows, edit=None):
        """Return the rows in random order with injected nulls, exact duplicates and modified duplicates."""
        rows = [
            {
                name: None if self.random() < 0.03 else value
                for name, value in row.items()
            }
            for row in rows
        ]
        duplicates = self.sample(rows, len(rows) // 8)
        modified_rows = [
            {
                **row,
                **(
                    edit
                    or self.choice(
                        [
                            {"descrizion": "x" * 90},
                            {"codice": (row["codice"] or "") + " "},
                        ]
                    )
                ),
            }
            for row in self.sample(rows[1:], max(len(rows) // 15, 1))
        ]
        return self.sample(
            rows + duplicates + modified_rows, len(rows + duplicates + modified_rows)
        )

    def staging(self):
        customers = [f"CÈ{n}" for n in range(45)] + [""]
        articles = [f"A{n}-TÈ" for n in range(30)]
        warehouses = ["M1", "MÈ2", "M3", "M4", ""]
        reasons = ["VEN", "ACQ", "ORD", "IMP"]
        lots = ["L1", "L2", "L3"]
        groups = ["G1", "G2", "GÈ3", "G4"]
        classes = ["K1", "K2", "K3"]
        doc_types = [
            "FA",
            "FA",
            "FB",
            "FI",
            "OC",
            "OF",
            "OX",
            "DD",
            "DT",
            "AI",
            "NC",
            "",
            " ",
        ]
        doc_keys = [("FA", "2025", "0")]
        doc_keys += [
            (self.hot(doc_types), self.choice(["2024", "2025"]), str(n // 2))
            for n in range(2, 150)
        ]

        def make_master_rows(codes, **generators):
            rows = [
                {
                    "codice": code,
                    **{name: generate() for name, generate in generators.items()},
                }
                for code in codes
            ]
            return self.spoiled(
                [{"descrizion": self.choice(_DESCRIPTIONS), **row} for row in rows]
            )

        def make_doc_key_fields(key):
            return dict(zip(("tipodoc", "esanno", "numerodoc"), map(self.respell, key)))

        def make_sampler(*options):
            return lambda: self.choice(options)

        random_flag = make_sampler(-1, 0, 1, 1, None)
        random_sign = make_sampler("+", "-", "", " ", None)
        counter = iter(range(2 * len(customers)))
        return {
            "anagrafe": make_master_rows(
                customers,
                partiva=lambda: self.respell(
                    self.choice([f"V{next(counter) // 4}"] * 9 + ["00 0"])
                ),
                codfiscale=lambda: self.respell(f"V{(next(counter) + 2) // 4}"),
                prov=make_sampler("MI", "MI", "MI", "mi", "", "MILANO"),
                localita=make_sampler("Como", "Lodi", None),
                email=make_sampler(*_ADDRESSES),
                dtultagg=self.day,
            )
            + [
                {
                    "codice": self.respell("OLD"),
                    "dtultagg": self.day(),
                    "prov": self.choice("AB"),
                }
                for _ in range(20)
            ],
            "magart": make_master_rows(
                articles,
                gruppo=lambda: self.use(groups),
                classe=lambda: self.use(classes),
                classeabc=make_sampler("A", "B", "C   "),
                timestamp_row=self.moment,
            )
            + [
                {"codice": self.respell("RIFATTO"), "timestamp_row": self.moment()}
                for _ in range(12)
            ],
            "lotti": make_master_rows(
                lots * 14, codicearti=lambda: self.choice(articles), datascad=self.day
            ),
            "magana": make_master_rows(warehouses, fiscale=random_flag),
            "caumag": make_master_rows(
                reasons,
                magaflag=random_flag,
                ppordin=random_sign,
                apordin=random_sign,
                ppimpegn=random_sign,
                apimpegn=random_sign,
            ),
            "maggrp": make_master_rows(groups, livello=random_flag),
            "magcls": make_master_rows(classes, livello=random_flag),
            "doctes": self.spoiled(
                [
                    {
                        **make_doc_key_fields(key),
                        "datadoc": self.day(),
                        "dataconseg": self.day(),
                        "codicecf": self.use(customers),
                        "valuta": self.choice(
                            ["EUR", "eur ", "USD", "usd ", "CHF", ""]
                        ),
                        "cambio": self.amount(8),
                        "eurocambio": self.choice(
                            [None, self.amount(6), self.amount(6)]
                        ),
                    }
                    for key in doc_keys[:-8]
                ],
                edit={"datadoc": "2025-10-15"},
            ),
            "docrig": self.spoiled(
                [
                    {
                        **make_doc_key_fields(self.hot(doc_keys)),
                        "numeroriga": self.randrange(9),
                        "codicearti": self.use(articles),
                        "magpartenz": self.use(warehouses),
                        "magarrivo": self.use(warehouses),
                        "lotto": self.use(lots),
                        **{name: self.amount(6) for name in ("quantita", "quantitare")},
                        **{
                            name: self.amount(8)
                            for name in ("prezzoun", "prezzotot", "scontiv")
                        },
                    }
                    for _ in range(900)
                ],
                edit={"aliiva": "22.00"},
            ),
            "magmov": self.spoiled(
                [
                    {
                        "id": 5_000_000_000 + n,
                        "datamov": self.day(),
                        "codicecf": self.use(customers),
                        "codicearti": self.use(articles),
                        "magazzino": self.use(warehouses),
                        "codcausale": self.use(reasons),
                        "lotto": self.use([*lots, 'a;"b"\r\n\\N']),
                        **{
                            name: self.amount(6)
                            for name in ("quantita", "valore", "ultcosto")
                        },
                        **{
                            name: random_flag()
                            for name in ("ordin", "impegn", "qtacar", "qtascar")
                        },
                    }
                    for n in range(600)
                ],
                edit={"qtaret": 1},
            ),
        }

    def maintenance(self):
        task_ids = list(range(1, 121))
        operator_ids = list(range(1, len(_ADDRESSES) + 2))
        task_ids_with_orphans = [*task_ids, 121, 999]

        def make_rule():
            kind = self.choice([*RULE_KINDS] * 5 + ["", "monthly"])
            columns = [
                spec.column
                for name, spec in RULE_KINDS.items()
                if (name == kind) != (self.random() < 0.06)
            ]
            intervals = [1] * 12 + [
                2,
                3,
                7,
                29,
                30,
                45,
                0,
                -1,
                -3000,
                9000,
                2**31 - 1,
                -(2**31),
            ]
            return {
                "task_id": self.hot(task_ids_with_orphans[1:]),
                "kind": kind,
                "active": self.choice([1] * 8 + [0, 2]),
                **{column: self.choice(intervals) for column in columns},
            }

        departments = [
            (1, "Stampa"),
            (1, "Altro"),
            (2, "STAMPA"),
            (3, ""),
            (4, None),
            (5, "R&D"),
            (None, "Tetto"),
        ]
        return {
            "departments": [
                {"department_id": key, "department_name": name}
                for key, name in departments
            ],
            "operators": [
                {"email": address, "first_name": self.choice(["Ada", None])}
                for address in _ADDRESSES
            ],
            TASKS: [
                {
                    "title": self.choice(
                        [self.hot(_TITLES), f"Controllo {task_id // 2}"]
                    ),
                    "estimated_minutes": self.choice([None, 0, 30, 2**31 - 1]),
                    "department_id": self.choice([None, 1, 2, 3, 4, 5, 6]),
                    "area_label": self.choice(
                        [None, "", "stampa", "stampa ", "Tetto", "r&d"]
                    ),
                    "responsible_operator_id": self.hot([*operator_ids, None]),
                    "active": 1 if task_id <= 2 else self.choice([1] * 8 + [0, 2]),
                    "created_at": self.choice([self.moment(), "2024-01-31T08:00"]),
                }
                for task_id in task_ids
            ],
            RULES: [{"task_id": 1, "kind": "INTERVAL_DAYS", "interval_days": 2}]
            + [make_rule() for _ in range(330)],
            EVENTS: [
                {
                    "task_id": self.hot(task_ids_with_orphans),
                    "done_at": self.moment(),
                    "done_by_operator_id": self.hot([None, *operator_ids]),
                    "notes": self.choice([None, "", "due\nrighe"]),
                }
                for _ in range(450)
            ],
            NOTIFICATION_LOG: [
                {
                    "task_id": self.hot(task_ids_with_orphans),
                    "recipient_email": self.hot(
                        ["Capo@example.com ", "capo@example.com", "turni@example.com"]
                    ),
                    "sent_at": self.moment(),
                }
                for _ in range(600)
            ],
        }

    def mail(self, task_count):
        message_ids = list(range(1, 91))
        task_ids = list(range(1, task_count + 3))
        addresses = [
            "capo@example.com",
            "CAPO@example.com  ",
            "rossi@example.com",
            "via@example.invalid",
        ]
        return {
            MAIL_MESSAGES: [
                {
                    "message_id": key,
                    "recipient_email": self.hot(addresses),
                    "queued_at": self.moment(),
                    "subject": "S",
                }
                for key in message_ids[:-3]
            ],
            MAIL_TASKS: [
                {"message_id": self.hot(message_ids), "task_id": self.hot(task_ids)}
                for _ in range(400)
            ],
            MAIL_OUTCOMES: [
                {
                    "message_id": self.hot(message_ids),
                    "reported_at": self.moment(),
                    "delivered": self.choice([True, False, False, False, False, None]),
                }
                for _ in range(200)
            ],
        }
