"""Test that the CSV separator, header and column types are inferred without altering values."""

import pytest

from basketcast.plans import ingestion
from basketcast.sources.csv_dialects import SEPARATORS, scan_csv_with_inferred_dialect
from basketcast.sources.single_file import write_csv_file
from basketcast.sources.tables import open_tables, read_table
from tests.support import collect_sorted_rows


@pytest.fixture
def detect(spark, tmp_path):
    def write_and_scan(content):
        (tmp_path / "unknown").write_bytes(content.encode())
        inferred = scan_csv_with_inferred_dialect(spark, f"{tmp_path}/unknown")
        return inferred and (
            inferred.separator,
            inferred.has_header,
            inferred.rows.dtypes,
            collect_sorted_rows(inferred.rows),
        )

    return write_and_scan


@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize("separator", SEPARATORS)
@pytest.mark.parametrize("name", ["products", "order_headers"])
def test_export_round_trips_in_every_dialect(
    spark, awkward_shop, tmp_path, name, separator, header
):
    df = open_tables(spark, awkward_shop).load(name)
    path = f"{tmp_path}/unknown"
    write_csv_file(df, path, separator=SEPARATORS[separator], header=header)
    inferred = scan_csv_with_inferred_dialect(spark, path)
    assert (inferred.separator, inferred.has_header) == (separator, header)
    assert inferred.rows.columns[:2] == (df.columns[:2] if header else ["V1", "V2"])
    assert collect_sorted_rows(inferred.rows) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    ("content", "separator"),
    [
        ("1;salt, fine\n2;tea, green\n", "semicolon"),
        ('"a,b,c"|x\n"d,e,f"|y\n', "pipe"),
        ("a,b,c\tx\n" * 5000 + "a\tx\n", "tab"),
        ("alone\nsalt, fine\npepper\n", "tab"),
    ],
    ids=[
        "numbers-break-the-tie",
        "quotes-hide-commas",
        "the-last-line-decides",
        "one-column",
    ],
)
def test_infers_separator(detect, content, separator):
    assert detect(content)[0] == separator


@pytest.mark.parametrize(
    ("content", "names"),
    [
        ("id,name\n1,name\n", ["id", "name"]),
        ("id,name\r\n", ["id", "name"]),
        ("town,land\nBonn,DE\nLyon,FR\n", ["town", "land"]),
        ('"",n,N\n1,2,3\n', ["V1", "n", "N_V3"]),
        ("Bonn,DE\nLyon,FR\nKiel,DE\n", None),
        ("1,name\n2,tea\n", None),
        (",tea\n2,salt\n", None),
    ],
)
def test_infers_header(detect, content, names):
    _, has_header, columns, rows = detect(content)
    assert (has_header, [name for name, _ in columns]) == (
        bool(names),
        names or ["V1", "V2"],
    )
    assert len(rows) == content.count("\n") - has_header


def test_last_row_widens_column_types_without_data_loss(detect):
    last_row = [
        "-7",
        "2.5",
        "9223372036854775808",
        "1e3",
        "007",
        " 7",
        "NaN",
        "1e999",
        '""',
        "NA",
    ]
    _, _, columns, rows = detect(
        "1,1,1,1,1,1,1,1,1,1,\n" * 3000 + ",".join(last_row) + ",\n"
    )
    expected_types = ["bigint", *["double"] * 3, *["string"] * 6, "bigint"]
    assert [dtype for _, dtype in columns] == expected_types
    assert rows[0] == (
        -7,
        2.5,
        2.0**63,
        1000.0,
        "007",
        " 7",
        "NaN",
        "1e999",
        "",
        "NA",
        None,
    )


def test_file_without_records_returns_none(detect):
    assert detect("") is None and detect("\n\n") is None


def test_inconsistent_field_count_raises(detect):
    with pytest.raises(Exception, match="Malformed"):
        detect("1;2\n3;4\n5;6;7\n")


def test_job_stores_and_profiles_each_file(spark, tmp_path):
    files = {
        "stock.tsv": 'sku\tunit.price\tnote\n1\t2.5\t"a\nb"\n2\t\t""\n2\t2.5\t\n',
        "parts/one.txt": "a|b\n1|x\n",
        "parts/two.txt": "a|b\n2|x\n",
        "nothing.csv": "",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(content)
    assert collect_sorted_rows(
        ingestion.load_undeclared_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    ) == [
        ("parts", 1, "pipe", True, "a", "bigint", 2, 0, 2, None),
        ("parts", 2, "pipe", True, "b", "string", 2, 0, 1, 2),
        ("stock", 1, "tab", True, "sku", "bigint", 3, 0, 2, None),
        ("stock", 2, "tab", True, "unit.price", "double", 3, 1, 1, None),
        ("stock", 3, "tab", True, "note", "string", 3, 1, 2, 3),
    ]
    stock_df = read_table(spark, f"{tmp_path}/out", "stock")
    assert collect_sorted_rows(stock_df) == [
        (1, 2.5, "a\nb"),
        (2, None, ""),
        (2, 2.5, None),
    ]
