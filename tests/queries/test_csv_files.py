"""Compare the CSV queries with results computed using Python's built-in CSV reader."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

from estiva.plans.sales import queries as sales
from estiva.plans.uploads import queries as uploads
from estiva.streaming import queries as streaming
from tests.support import by_hand
from tests.support.by_hand import (
    parse_cents,
    csv_records,
    csv_table,
    group_by,
    cents_to_decimal,
    whole,
)
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows

HEADERS = ["Data", "Produto", "Loja", "Quantidade Vendida", "Preco Unitario"]
UPLOAD_HEADERS = ["COLUNA_1", "COLUNA_2", "COLUNA_3", "CPF"]


def is_selected_sales_file(file) -> bool:
    return file.folder == "Vendas" and "Vendas" in file.file_name


def select_sales_files(data_dir) -> list:
    return [
        file
        for file in read_table_rows(data_dir, "sales_files")
        if is_selected_sales_file(file)
    ]


def parse_sale(
    record: dict, quantity_header: str = "Quantidade Vendida"
) -> SimpleNamespace:
    quantity = whole(record[quantity_header]) or 0
    revenue = quantity * (parse_cents(record["Preco Unitario"]) or 0)
    return SimpleNamespace(
        product=record["Produto"],
        store=record["Loja"],
        quantity=quantity,
        revenue=revenue,
    )


def read_selected_sales(data_dir) -> list:
    return [
        parse_sale(r)
        for file in select_sales_files(data_dir)
        for _, r in csv_records(file.csv_text)
    ]


def expected_reports(data_dir) -> list[tuple]:
    reports = {
        "quantity_by_product": (lambda s: s.product, lambda s: s.quantity * 100),
        "revenue_by_product": (lambda s: s.product, lambda s: s.revenue),
        "revenue_by_store": (lambda s: s.store, lambda s: s.revenue),
    }
    rows = []
    for report, (group_key, measure) in reports.items():
        groups = group_by(read_selected_sales(data_dir), group_key)
        totals = sorted(
            (k, sum(map(measure, v))) for k, v in groups.items() if k is not None
        )
        if report != "revenue_by_store":
            totals.sort(key=lambda entry: -entry[1])
        rows += [
            (report, k, cents_to_decimal(total), rank)
            for rank, (k, total) in enumerate(totals, 1)
        ]
    return rows


def store_product_totals(lines: list) -> list[tuple]:
    return [
        (
            *key,
            len(group),
            sum(s.quantity for s in group),
            cents_to_decimal(sum(s.revenue for s in group)),
        )
        for key, group in group_by(lines, lambda s: (s.store, s.product)).items()
        if None not in key
    ]


def test_sales_folder_report(spark, data_dir):
    assert collect_rows(sales.sales_folder_report(spark, data_dir)) == expected_reports(
        data_dir
    )


def test_stream_sales_folder(spark, data_dir):
    expected = store_product_totals(read_selected_sales(data_dir))
    assert_same_rows(streaming.stream_sales_folder(spark, data_dir), expected)


def test_csv_scan_by_filename(spark, data_dir):
    expected = [
        (
            file.file_name,
            row_no,
            by_hand.day(r["Data"]),
            r["Produto"],
            r["Loja"],
            r["SKU"],
        )
        + (
            whole(r["Quantidade Vendida"]),
            cents_to_decimal(parse_cents(r["Preco Unitario"])),
        )
        for file in select_sales_files(data_dir)
        for row_no, r in csv_records(file.csv_text)
    ]
    assert_same_rows(sales.csv_scan_by_filename(spark, data_dir), expected)


def test_sales_net_of_returns(spark, data_dir):
    returns = [
        parse_sale(record, "Quantidade Devolvida")
        for file in read_table_rows(data_dir, "sales_files")
        if file.folder == "Vendas"
        and "Devolucoes" in file.file_name
        and not is_selected_sales_file(file)
        for _, record in csv_records(file.csv_text)
    ]
    sold, returned = (
        group_by(lines, lambda s: s.product)
        for lines in (read_selected_sales(data_dir), returns)
    )
    expected = [
        (
            product,
            sum(s.quantity for s in sold[product]),
            sum(s.quantity for s in returned[product]),
        )
        + (
            cents_to_decimal(
                sum(s.revenue for s in sold[product])
                - sum(s.revenue for s in returned[product])
            ),
        )
        for product in {*sold, *returned} - {None}
    ]
    assert_same_rows(sales.sales_net_of_returns(spark, data_dir), expected)


def test_sales_file_audit(spark, data_dir):
    def has_invalid_number(record: dict) -> bool:
        parsers = {"Quantidade Vendida": whole, "Preco Unitario": by_hand.number}
        return any(
            record[name] and parse(record[name]) is None
            for name, parse in parsers.items()
        )

    expected = []
    for file in read_table_rows(data_dir, "sales_files"):
        header, records = csv_table(file.csv_text)
        missing_columns = [name for name in HEADERS[1:] if name not in header]
        n_short = sum(len(fields) < len(header) for fields in records)
        n_overlong = sum(len(fields) > len(header) for fields in records)
        n_invalid = sum(
            has_invalid_number(record) for _, record in csv_records(file.csv_text)
        )
        counts = (len(records), n_short, n_overlong, n_invalid)
        expected.append(
            (file.file_id, is_selected_sales_file(file), missing_columns, *counts)
        )
    assert_same_rows(sales.sales_file_audit(spark, data_dir), expected)


def test_resent_sales_files(spark, data_dir):
    def build_content_key(file) -> frozenset:
        records = [
            tuple(r[name] for name in HEADERS) for _, r in csv_records(file.csv_text)
        ]
        return frozenset(Counter(filter(any, records)).items())

    files = sorted(
        select_sales_files(data_dir), key=lambda file: (file.modified_at, file.file_id)
    )
    expected = [
        (duplicate.file_id, original.file_id, sum(count for _, count in record_counts))
        for record_counts, (original, *duplicates) in group_by(
            files, build_content_key
        ).items()
        for duplicate in duplicates
        if record_counts
    ]
    assert_same_rows(sales.resent_sales_files(spark, data_dir), expected)


def inferred_type(name: str, values: list[str]) -> str:
    if name == "CPF" or not values:
        return "string"
    if all(by_hand.number(value) is not None for value in values):
        return "double" if "." in "".join(values) else "bigint"
    return (
        "boolean"
        if {value.lower() for value in values} <= {"true", "false"}
        else "string"
    )


def test_csv_scan_inferred(spark, data_dir):
    expected = []
    for table in ("sales_files", "load_files"):
        for file in read_table_rows(data_dir, table):
            header, records = csv_table(file.csv_text)
            records = [
                fields + [""] * len(header)
                for fields in records
                if len(fields) <= len(header)
            ]
            for index, name in enumerate(header):
                values = [
                    fields[index] for fields in records if by_hand.clean(fields[index])
                ]
                counts = (len(values), len(records) - len(values))
                data_type = inferred_type(name, values)
                expected.append(
                    (table, file.file_id, index + 1, name, data_type, *counts)
                )
    assert_same_rows(uploads.csv_scan_inferred(spark, data_dir), expected)


def upload_texts(data_dir) -> list[tuple]:
    return [
        (file.file_id, row_no, *[record[name] for name in UPLOAD_HEADERS])
        for file in read_table_rows(data_dir, "load_files")
        for row_no, record in csv_records(file.csv_text)
    ]


def test_upload_texts(spark, data_dir):
    assert_same_rows(uploads.upload_texts(spark, data_dir), upload_texts(data_dir))


def test_upload_values(spark, data_dir):
    raw_rows = upload_texts(data_dir)
    column_types = [
        inferred_type(name, [row[index] for row in raw_rows if row[index]])
        for index, name in enumerate(UPLOAD_HEADERS, start=2)
    ]
    parsers = {"string": str, "bigint": int, "double": float}
    expected = [
        (
            *row[:2],
            *[
                text and parsers[data_type](text)
                for text, data_type in zip(row[2:], column_types)
            ],
        )
        for row in raw_rows
    ]
    assert_same_rows(uploads.upload_values(spark, data_dir), expected)


def is_too_long(text: str | None) -> bool:
    return len(text or "") > 8000


def as_text(r: dict) -> tuple[tuple, bool]:
    values = (by_hand.day(r["COLUNA_1"]), r["COLUNA_2"], r["COLUNA_3"])
    return values, bool(r["COLUNA_1"] and not values[0]) or any(
        map(is_too_long, values[1:])
    )


def as_typed(r: dict) -> tuple[tuple, bool]:
    amount = by_hand.double(r["COLUNA_3"])
    values = (
        by_hand.parse_timestamp(r["COLUNA_1"], "%m/%d/%Y", " T"),
        r["COLUNA_2"] or "nan",
        amount,
    )
    return (*values, r["CPF"]), bool(r["COLUNA_3"] and amount is None) or is_too_long(
        values[1]
    )


def loaded(file, parse_record) -> list[tuple]:
    rows = []
    for batch_no, batch in enumerate(
        by_hand.split_into_batches(csv_records(file.csv_text))
    ):
        outcome = (
            "dead_letter"
            if any(parse_record(record)[1] for _, record in batch)
            else "loaded"
        )
        rows += [
            (file.file_name, row_no, batch_no, *parse_record(record)[0], outcome)
            for row_no, record in batch
        ]
    return rows


def test_text_csv_load(spark, data_dir):
    expected = [
        row
        for file in read_table_rows(data_dir, "load_files")
        for row in loaded(file, as_text)
    ]
    assert_same_rows(uploads.text_csv_load(spark, data_dir), expected)


def test_typed_csv_load(spark, data_dir):
    files = read_table_rows(data_dir, "load_files")
    expected = [row for file in files for row in loaded(file, as_typed)]
    assert_same_rows(uploads.typed_csv_load(spark, data_dir), expected)


def test_stream_csv_load(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "load_files"):
        rows = loaded(file, as_text)
        outcomes = Counter(row[-1] for row in rows)
        n_batches = len({row[2] for row in rows})
        n_overlong = len(csv_table(file.csv_text)[1]) - len(rows)
        counts = (n_batches, outcomes["loaded"], outcomes["dead_letter"], n_overlong)
        expected.append((file.file_name, *counts))
    assert_same_rows(streaming.stream_csv_load(spark, data_dir), expected)


def typed_cell(text: str | None, data_type: str) -> tuple:
    return (
        text if data_type == "string" else None,
        float(text) if text and data_type in ("bigint", "double") else None,
        text.lower() == "true" if text and data_type == "boolean" else None,
    )


def test_csv_stack_all_columns(spark, data_dir):
    type_validators = {
        "bigint": lambda text: by_hand.number(text) is not None and "." not in text,
        "double": lambda text: by_hand.number(text) is not None,
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    columns, expected = {}, []
    for file in sorted(select_sales_files(data_dir), key=lambda file: file.file_id):
        records = csv_records(file.csv_text)
        for name in dict.fromkeys(csv_table(file.csv_text)[0]):
            columns.setdefault(name, []).extend(
                (file.file_id, row_no, r[name]) for row_no, r in records
            )
    for column_no, (name, cells) in enumerate(columns.items(), start=1):
        values = [text for _, _, text in cells if text]
        data_type = next(
            (
                t
                for t, is_valid in type_validators.items()
                if values and all(map(is_valid, values))
            ),
            "string",
        )
        expected += [
            (*row_key, column_no, name, data_type, *typed_cell(text, data_type))
            for *row_key, text in cells
        ]
    assert_same_rows(sales.csv_stack_all_columns(spark, data_dir), expected)
