"""Generate a small dataset in which nearly every value is an edge case.

All data is synthetic, including the taxpayer IDs and the corrupted files.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote, quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import utc
from tests.support.xlsx_builder import (
    CUSTOM_DATE,
    RawCell,
    build_formula_cell,
    build_styled_cell,
    workbook,
)

INSTANT = pa.timestamp("us", "UTC")
TEXT = pa.string()
ID = pa.int64()
FIELD_LIST = pa.list_(pa.struct({"column_name": TEXT, "data_type": TEXT}))
FILE_COLUMNS = {"file_name": TEXT, "modified_at": INSTANT}
COLUMNS = {
    "sales_history": {
        "line_id": ID,
        "sold_at": INSTANT,
        "arrived_at": INSTANT,
        "loja": TEXT,
    }
    | {
        "produto": TEXT,
        "quantidade_vendida": ID,
        "preco_unitario": pa.decimal128(18, 2),
    },
    "sales_files": {"file_id": ID, "folder": TEXT, **FILE_COLUMNS, "csv_text": TEXT},
    "load_files": {"file_id": ID, **FILE_COLUMNS, "csv_text": TEXT},
    "load_rows": {"row_id": ID}
    | dict.fromkeys(["file_name", "coluna_1", "coluna_2", "coluna_3", "cpf"], TEXT),
    "workbooks": {
        "file_id": ID,
        "folder": TEXT,
        **FILE_COLUMNS,
        "xlsx_bytes": pa.binary(),
    },
    "source_columns": {
        "row_id": ID,
        "table_name": TEXT,
        "column_name": TEXT,
        "column_type": TEXT,
    },
    "lake_tables": {
        "table_id": ID,
        "catalog_name": TEXT,
        "schema_name": TEXT,
        "table_name": TEXT,
    }
    | {"is_temporary": pa.bool_(), "read_error": TEXT, "field_list": FIELD_LIST},
    "lake_orders": {
        "cd_pedido": ID,
        "cd_cliente": ID,
        "nr_nota": TEXT,
        "ie_ativo": pa.bool_(),
    }
    | {"dt_validade": TEXT, "vlr_total": pa.decimal128(12, 2), "avaliacao": TEXT}
    | {"criado_em": INSTANT, "nome": TEXT, "peso": pa.float32(), "altura": pa.float64()}
    | {"qtd": pa.int32(), "parcelas": pa.int16(), "etiquetas": pa.list_(TEXT)},
    "raw_contacts": {"sync_id": ID, "contact_id": ID, "ativo": pa.int32()}
    | dict.fromkeys(["nome", "saldo", "dt_cadastro", "origem", "dt_carga"], TEXT)
    | {"foto": pa.binary(), "limite": pa.decimal128(12, 2)}
    | {"is_deleted": pa.bool_(), "synced_at": INSTANT},
    "target_contacts": {"contact_id": ID, "ativo": pa.int32(), "nome": TEXT}
    | {"saldo": pa.float64(), "dt_carga": INSTANT},
    "http_replies": {
        "reply_id": ID,
        "service": TEXT,
        "url": TEXT,
        "fetched_at": INSTANT,
    }
    | {"status_code": pa.int32(), "body": TEXT, "error_text": TEXT},
    "song_requests": {
        "request_id": ID,
        "requested_at": INSTANT,
        "banda": TEXT,
        "musica": TEXT,
    },
    "raw_rows": {"row_id": ID, "table_name": TEXT, "synced_at": INSTANT}
    | {"cells": pa.list_(pa.struct({"column_name": TEXT, "cell_text": TEXT}))},
    "lake_rows": {"row_id": ID, "table_id": ID, "cells": pa.list_(TEXT)},
    "stamp_rows": {"row_id": ID, "file_name": TEXT, "coluna_1": TEXT},
}


def _split_with_null(delimited_text: str) -> list[str | None]:
    return [*delimited_text.split("|"), None]


STORES = _split_with_null("São João|são joão| Sul|A+B/C*~||None|東京")
PRODUCTS = _split_with_null(
    'Cabo, 2m|Cabo "A"|cabo  a |Cabó A|Cabo B|Cabo BC|Mouse €||None|x|😀|￮'
)
VALID_DATES = _split_with_null(
    "2024-02-29|1/2/2024|13/01/2024 8:5:9|2024-1-2   23:59:59|3/3/2024|0001-01-01|1582-10-10"
    "|9999-12-31|2018-11-04 0:30:00|2024-02-01 00:00:00|NULL||#N/A N/A"
)
DATES = VALID_DATES + _split_with_null(
    "2023-02-29|01/13/2024|1/2/24| 2024-01-02|2024-01-02 |2024-01-02\n|2024-01-02T08:30:00"
    "|2024-01-02 24:00:00|2024-01-02 08:30|2024-01-02 1:1:60|0000-01-01|２０２４-01-02|2024|Null"
)
VALID_NUMBERS = _split_with_null(
    "3|003|3.0|+4| -2 |1.005|-1.005|2147483648|-2147483648|999999999999999|NA"
)
NUMBERS = VALID_NUMBERS + _split_with_null(
    "12,50|.5|5.|1e3|R$ 3|1234567890123456|\t1|1\n|١|NaN |Infinity"
)
NOTES = _split_with_null(
    'a,b|say "hi"|"|back\\slash\\| padded |two\nlines|cr\rlf\r\n|#hash|nan|😀|\\"|""'
)
TAXPAYERS = _split_with_null(
    "00000000007|7|000.000.000-07| 12 |123456789012|12a|.-|n/a|٣"
)
LONG_TEXTS = ["é" * 8000, "😀" * 8000, "x" * 8001]
BANDS = _split_with_null("AC/DC|ac/dc |Õ?#%+&||  |東京*~")
SONGS = _split_with_null('Um|um| Dois||"Três"\\')

QUOTE_BODIES = [
    '{"USDBRL":{"bid":"4.5","ask":4.6},"EURBRL":{"bid":6.1234565,"ask":" 7 "},"n":1,"s":"{}"}',
    '{"USDBRL":{"bid":"1"},"USDBRL":{"bid":"9","bid":"5.25"},"x\\u00e9":{},"list":[{"bid":1}]}',
    '{"USDBRL":{"bid":"2"},"USDBRL":7,"EURBRL":{"bid":1e15,"ask":1e3},"BTC":{"bid":"1e3"}}',
    ' {\n"USDBRL" : {"bid":0.0000004,"ask":true},"usdbrl":{"bid":-3,"ask":{"bid":1}}} ',
    '{"USDBRL":{"bid":"4.75","ask":null}} trailing',
    '{"USDBRL":{"bid":"4.8"}',
    '[{"USDBRL":{"bid":"4.9"}}]',
    "{'USDBRL':{'bid':'4.1'}}",
    '{"USDBRL":{"bid":3.5,"":"[:\\"]","more":[1e400,"2:",{":":null,"\\\\":[]}],"no":false}}',
    *_split_with_null("|{}|<html>|null"),
]
LYRICS_BODIES = [
    '{"lyrics":"la\\nla \\"\\u00e3\\" \\ud83d\\ude00"}',
    '{"lyrics":"first","meta":{"lyrics":"inner"},"none":null,"lyrics":"last"}',
    '{"lyrics":"cut',
    '{"erro":{"motivo":"limite"}}',
    *_split_with_null(
        '{"lyrics":" "}|{"lyrics":""}|{"lyrics":12}|{"Lyrics":"x"}|{"lyrics":["x"]}|{}|["x"]'
    ),
]
WEATHER_BODIES = _split_with_null(
    "Sol\nChuva 0.0 mm\nChuva 3 mm|Chuva 0.01 mm|Sem Chuva 2 mm\n|Chuva 2. mm\nChuva 00 mm\n|?"
)


def write_empty_tables(folder: Path) -> None:
    """Write an empty Parquet file for each table."""
    _write_tables(folder, dict.fromkeys(COLUMNS, []))


def write_awkward_tables(folder: Path, seed: int = 7) -> None:
    """Write all tables with random combinations of the edge-case values above."""
    generator = _RowGenerator(seed)
    _write_tables(folder, {name: getattr(generator, name)() for name in COLUMNS})


def _write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    for name, rows in tables.items():
        table = pa.Table.from_struct_array(pa.array(rows, pa.struct(COLUMNS[name])))
        pq.write_table(table, folder / f"{name}.parquet")


def _to_csv(rows: list, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


class _RowGenerator(random.Random):
    """Seeded generator of synthetic rows for each table."""

    def rows(self, count: int, *pools: list) -> list[tuple]:
        """Generate rows with a unique random ID and one value sampled from each pool."""
        return [
            (id_, *map(self.choice, pools))
            for id_ in self.sample(range(-9, 9 * count), count)
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 20

    def moments(self, count: int) -> list:
        """Sample timestamps near midnight UTC, with frequent ties and some exactly a week apart."""
        days = [0, 1, 7, 8, 29, 30, 95, 300, 330, 340]
        offsets = [
            timedelta(microseconds=micros)
            for micros in (0, -1, 1, 120_000, 7_200_000_000)
        ]
        start = utc(2024, 1, 2)
        return [
            start + timedelta(self.choice(days)) + self.choice(offsets)
            for _ in range(count)
        ]

    def sales_history(self) -> list[tuple]:
        prices = [
            Decimal(price)
            for price in "10 10 10.01 9 50 50.01 2 1.99 0 -3 98765.43".split()
        ]
        timestamps = self.moments(40)
        quantities = [None, -2, 0, 1, 1, 2, 3, 10**6]
        rows = self.rows(
            1500,
            [*timestamps, None],
            timestamps,
            STORES,
            PRODUCTS,
            quantities,
            [*prices, None],
        )
        return self.with_copies(
            [*rows, (-99, None, timestamps[0], "Vazia", "Sem valores", None, None)]
        )

    def sales_files(self) -> list[tuple]:
        header = ["Data", "Produto", "Loja", "Quantidade Vendida", "Preco Unitario"]
        records = [
            row[1:]
            for row in self.rows(90, DATES, PRODUCTS + NOTES, STORES, NUMBERS, NUMBERS)
        ]
        ragged_records = [
            (*record, "", "x")[: self.randint(1, 7)] for record in records
        ]
        contents = {
            "Vendas 1.csv": _to_csv([header, *records]),
            "again Vendas.txt": "\ufeff\n"
            + _to_csv([row[::-1] for row in [header, *records[::-1]]]),
            "Vendas quoted": _to_csv(
                [header, *records, [None] * 5], quoting=csv.QUOTE_ALL
            ).rstrip(),
            "Vendas one more.csv": _to_csv([header, *records, records[0]]),
            "Vendas ragged.csv": _to_csv([header, [], *ragged_records, [" "], [""]]),
            "Vendas twice.csv": _to_csv(
                [["Loja", "Produto", "Loja", "SKU", "produto"], *records]
            ),
            "Vendas Devolucoes.csv": _to_csv([header, *records[:5]]),
            "Devolucoes.csv": _to_csv(
                [[*header[:3], "Quantidade Devolvida", header[4]], *records[:40]]
            ),
            "Vendas semicolons.csv": "Data;Produto;Loja\n1/2/2024;x;y\n1/2/2024;a,b;y\n",
            "Vendas stray.csv": 'Produto,Loja,,NA\nTela 24",Sul,TRUE,1\nTela 27",Sul,false,2.5',
            "Vendas header.csv": _to_csv([header]),
            "Vendas empty.csv": "",
            "Vendas blank.csv": "\r\n\n",
            "vendas.csv": _to_csv([header, *records]),
        }
        files = [("Vendas", name, text) for name, text in contents.items()]
        files.append(("Vendas/Antigos", "Vendas 1.csv", contents["Vendas 1.csv"]))
        timestamps = self.moments(2)
        return [
            (-n, *file[:2], self.choice(timestamps), file[2])
            for n, file in enumerate(files)
        ]

    def uploads(self) -> dict[str, list[tuple]]:
        def generate_records(
            count: int, dates: list, numbers: list, notes: list = NOTES
        ) -> list[tuple]:
            return [
                row[1:] for row in self.rows(count, dates, notes, numbers, TAXPAYERS)
            ]

        large_upload = generate_records(702, VALID_DATES, VALID_NUMBERS)
        large_upload[101] = ("31/02/2024", LONG_TEXTS[2], "1", "7")
        large_upload[350] = ("1/2/2024", "x", LONG_TEXTS[2], "7")
        large_upload[351] = ("no date", "x", "1", "7")
        large_upload[600] = ("1/2/2024", *LONG_TEXTS[:2], "7")
        return {
            "large.csv": large_upload,
            "Large.csv": generate_records(199, VALID_DATES, VALID_NUMBERS),
            "large.csv#1": generate_records(250, VALID_DATES, VALID_NUMBERS),
            ' "dirty", one ': generate_records(99, DATES, NUMBERS, NOTES + LONG_TEXTS),
            "": [("bad", None, None, None)],
            "american": [("1/13/2024", "a", "1", "2"), ("1/2/2024", "a", "1", "2")] * 2,
        }

    def load_rows(self) -> list[tuple]:
        rows = [
            (name, *row) for name, records in self.uploads().items() for row in records
        ]
        rows_with_ids = [(3 * index - 50, *row) for index, row in enumerate(rows)]
        return self.sample(rows_with_ids, len(rows_with_ids))

    def load_files(self) -> list[tuple]:
        header = ["COLUNA_1", "COLUNA_2", "COLUNA_3", "CPF"]
        contents = {
            name: _to_csv(
                [header, *records[:50], ["too"] * 5, ["2024-01-01"], *records[50:]]
            )
            for name, records in self.uploads().items()
        }
        contents["other columns"] = "cpf,COLUNA_1,,CPF,CPF,a.b`\n1,bad,2,3,4,5\n"
        contents |= {
            "empty": "",
            "header": _to_csv([header]),
            "overlong": "COLUNA_1\n1,2\n",
        }
        return [
            (n, name, utc(2024, 1, 1), text)
            for n, (name, text) in enumerate(contents.items())
        ]

    def workbooks(self) -> list[tuple]:
        header = [
            "Loja",
            "Data",
            "Produto",
            "Preco Unitario",
            "Quantidade Vendida",
            "Loja",
        ]
        dates = [
            *DATES[:6],
            build_styled_cell(45323.999999, CUSTOM_DATE),
            build_styled_cell(59, CUSTOM_DATE),
            45323,
        ]
        numbers = [
            *NUMBERS,
            2,
            1.005,
            0.1 + 0.2,
            True,
            build_formula_cell("1+2", 3),
            build_formula_cell("A1"),
        ]
        products = [*PRODUCTS, *NOTES, 7, False, RawCell('t="e"><v>#REF!</v>')]
        sales = [
            header,
            *[
                row[1:]
                for row in self.rows(60, STORES, dates, products, numbers, numbers)
            ],
        ]
        columns = [row[:0:-1] for row in self.source_columns()[:80]]
        metadata = [["column_type", "column_name", "table_name"], *columns]
        truncated_xml = "<worksheet><sheetData><row><c><v>1</v></c></row><row>"
        files = [
            (
                "Vendas",
                "a.b.xlsx",
                workbook({"1": [*sales, [], header], "2": truncated_xml, "3": sales}),
            ),
            ("Vendas", "mac", workbook({"P&D": sales, "empty": []}, from_1904=True)),
            ("Vendas", "late header.xlsx", workbook({"x": [[], *sales]})),
            ("Vendas", "first bad.xlsx", workbook({"x": truncated_xml, "y": sales})),
            ("Vendas", "cut.xlsx", workbook({"x": sales})[:400]),
            (
                "Metadados",
                "m.xlsx",
                workbook({"Colunas": metadata, "more": metadata[:9]}),
            ),
            (
                "Metadados",
                "untyped.xlsx",
                workbook({"x": [row[1:] for row in metadata]}),
            ),
            ("Metadados", "none.xlsx", b""),
            (
                "Diversos",
                "a.b.xlsx",
                workbook({"1": [[None], ["x"], [""], [0]], "../up": [[1]]}),
            ),
            ("Diversos", ".hidden", workbook({"x": [[None, None, " "]]})),
        ]
        return [
            (n, *file[:2], utc(2024, 1, 1), file[2]) for n, file in enumerate(files)
        ]

    def source_columns(self) -> list[tuple]:
        table_names = _split_with_null(
            "FILE_RAW_A|A|a|FILE_RAW_B_FILE_RAW_|file_raw_c|FILE_RAW_|FILE_RAW_AÇÃO"
        )
        column_names = _split_with_null(
            "ORIGEM|origem|DT_CARGA|DT_X|dt_y|CD_A|VLR_A|a b||_"
        )
        column_types = _split_with_null(
            "int|bit|bigint|varchar|nvarchar|datetime|float|varbinary|INT|int |decimal"
        )
        return self.rows(300, table_names, column_names, column_types) + [
            (-99, "EMPTY", None, None)
        ]

    def lake_tables(self) -> list[tuple]:
        key_columns = [f"CD_{index}" for index in range(40)]
        column_names = key_columns + _split_with_null(
            "cd_1|dt_a|Nr_valor|IE_x|avaliação|preço|a]b|a`b|1st|a\n||xDT_|custo"
        )
        column_types = _split_with_null(
            "string|tinyint|int|bigint|decimal(12,2)|double|float|date|timestamp|timestamp_ntz"
            "|array<decimal(10,2)>|INT|boolean"
        )
        field_lists = [
            [
                row[1:]
                for row in self.rows(self.randint(1, 5), column_names, column_types)
            ]
            for _ in range(99)
        ]
        table_names = _split_with_null(
            "a|A|b_|ação|tbl_exemplo_tbl_exemplo_x|EXEMPLO_exemplo_X|o'x]`|"
        )[:-1]
        self.listing = self.rows(
            150,
            ["lago"] * 5 + ["la`go"],
            ["importado", "outro"],
            table_names,
            [False] * 9 + [True],
            [None] * 20 + ["", "first\r\nsecond"],
            [*field_lists, None, [], [None, ("CD_1", "int")]],
        )
        return self.listing

    def lake_orders(self) -> list[tuple]:
        amounts = (
            "0 -0.5 12.99 2147483647.99 2147483648 -2147483648.99 -2147483649".split()
        )
        special_floats = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0]
        heights = [
            18.8,
            -1.5,
            1e7,
            1e15,
            1e16,
            2e23,
            1e-4,
            2.5e-5,
            5e-324,
            2147483647.5,
            2.0**31,
        ]
        return self.rows(
            300,
            [None, 1, 12, 123, -1, 5],
            NUMBERS,
            [None, True, False],
            DATES,
            [None, *map(Decimal, amounts)],
            NUMBERS,
            [
                *self.moments(20),
                None,
                utc(1969, 12, 31, 23, 59, 59, 5),
                utc(2018, 11, 4, 0, 30),
            ],
            _split_with_null("São Paulo|€10|Lovin’|漢|€\x85|\x85||None") + LONG_TEXTS,
            [*special_floats, 2.4],
            [*special_floats, *heights],
            [None, 23, 3, -1],
            [None, 1, -32768],
            [None, [], [None], [None, "a"], ["a, b", "", None]],
        )

    def raw_contacts(self) -> list[tuple]:
        contact_ids = [None, *range(30), *[1] * 15]
        shared_pools = [
            [0, 1, 1, 1, None],
            ["Ana"] * 5 + _split_with_null("ana"),
            ["3"] * 30 + NUMBERS,
        ]
        ignored_pools = [
            DATES,
            _split_with_null("x"),
            DATES,
            [None, b"\0"],
            [None, Decimal(1)],
        ]
        deleted_flags = [False] * 4 + [True]
        return self.with_copies(
            self.rows(
                400,
                contact_ids,
                *shared_pools,
                *ignored_pools,
                deleted_flags,
                self.moments(60),
            )
        )

    def target_contacts(self) -> list[tuple]:
        pools = [
            [1, 1, None],
            ["Ana", "Ana", None],
            [3.0, 3.0, 1e7, None, float("nan")],
        ]
        load_timestamps = [*self.moments(30), utc(2025, 1, 1), None, None]
        return [
            (n, *map(self.choice, pools), self.choice(load_timestamps))
            for n in range(8, 40)
        ]

    def http_replies(self) -> list[tuple]:
        lyrics_urls = [
            f"https://lyrics.example/v1/{quote(band or '', '')}/{quote(song or '', '')}"
            for band in BANDS
            for song in SONGS
        ]
        weather_urls = [
            f"https://weather.example/{quote_plus(city)}" for city in STORES[:-2]
        ]
        services = {
            "quotes": (["https://quotes.example/last"], QUOTE_BODIES),
            "lyrics": (lyrics_urls[3:], LYRICS_BODIES),
            "weather": (weather_urls, WEATHER_BODIES),
        }
        status_codes = [200] * 9 + [203, 404, 429, 500, 503, None, None]
        responses = [
            (service, *row[1:])
            for service, (urls, bodies) in services.items()
            for row in self.rows(
                150,
                urls,
                self.moments(25),
                status_codes,
                bodies,
                _split_with_null("timeout"),
            )
        ]
        return [
            (index, *response)
            for index, response in enumerate(self.sample(responses, len(responses)))
        ]

    def song_requests(self) -> list[tuple]:
        return self.with_copies(self.rows(300, self.moments(30), BANDS, SONGS))

    def raw_rows(self) -> list[tuple]:
        metadata = self.source_columns()
        column_names = sorted(
            {name for _, _, name, _ in metadata if name is not None}
        ) + [None]
        table_names = sorted(
            {table.lower() for _, table, _, _ in metadata if table is not None}
        )
        cell_values = NUMBERS + DATES + ["0", "1"]
        cell_lists = [
            [
                row[1:]
                for row in self.rows(self.randint(0, 9), column_names, cell_values)
            ]
            for _ in range(99)
        ]
        return self.rows(
            200, [*table_names, "unlisted"], self.moments(9), [*cell_lists, None]
        )

    def lake_rows(self) -> list[tuple]:
        cell_values = _split_with_null("1|2|02|2 |x||NULL")
        cell_lists = [
            self.choices(cell_values, k=self.randint(0, 6)) for _ in range(99)
        ]
        return self.rows(
            900, [*[table[0] for table in self.listing[9:]], -99], [*cell_lists, None]
        )

    def stamp_rows(self) -> list[tuple]:
        date_strings = _split_with_null(
            "05Feb2024|5 Marketing 2024|Mon, 05 Feb 2024 10:00:00 GMT|3 de maio de 99"
        )
        return self.rows(
            200, list("abcdefghijklmnopqrstuvwxyz"), DATES + date_strings * 4
        )
