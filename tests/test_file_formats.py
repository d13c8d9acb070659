"""Test the file readers and writers. All files are synthetic, and some are deliberately corrupt."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formtally.sources.outbox import WAREHOUSE, Outbox
from formtally.sources.pdf import count_pages
from formtally.sources.sheets import (
    ROWS_IN_MEMORY,
    ROWS_PER_BLOCK,
    explode_rows,
    get_first_blocks,
    read_csv_files,
    read_workbooks,
)
from formtally.sources.xlsx import read_first_sheet_rows, format_number
from tests.support.files import (
    make_compressed_pdf,
    make_page_objects,
    make_pdf,
    make_pdf_revision,
    make_workbook,
    make_workbook_from_xml,
)
from tests.support.scenes import read_sent_files
from tests.support.tables import assert_same_rows

NESTED_PAGE_TREE = make_page_objects(3) | {
    2: b"<< /Type /Pages /Kids [3 0 R 12 0 R] /Count 3 >>",
    3: b"<< /Type /Pages /Kids 4 0 R /Count 2 >>",
    4: b"[10 0 R 11 0 R]",
}
MISLEADING_TEXT = make_page_objects(2) | {
    1: b"<< /Type /Catalog /Lang (a (nested) \\) /Pages 10 0 R endobj) % /Pages 11 0 R\n /Pages 2 0 R >>",
    5: b"<< /Type /Page >>",
}


@pytest.mark.parametrize(
    "content, pages",
    [
        pytest.param(make_pdf(7), 7, id="flat"),
        pytest.param(make_pdf(0), 0, id="no pages"),
        pytest.param(b"mail header\n" + make_pdf(2), 2, id="bytes before the header"),
        pytest.param(b"mail header\n" * 500 + make_pdf(5), 5, id="late header"),
        *(
            pytest.param(
                make_compressed_pdf(NESTED_PAGE_TREE, n), 3, id=f"row filter {n}"
            )
            for n in (0, 1, 3, 4)
        ),
        pytest.param(make_pdf_revision(NESTED_PAGE_TREE), 3, id="nested"),
        pytest.param(make_compressed_pdf(NESTED_PAGE_TREE), 3, id="compressed"),
        pytest.param(
            make_pdf_revision(MISLEADING_TEXT),
            2,
            id="strings, comments and stray pages",
        ),
        pytest.param(
            make_pdf_revision({2: make_page_objects(1)[2]}, earlier=make_pdf(4)),
            1,
            id="pages removed later",
        ),
        pytest.param(
            make_pdf_revision(
                make_page_objects(6),
                earlier=make_compressed_pdf(NESTED_PAGE_TREE) + b"\n",
            ),
            6,
            id="pages added later",
        ),
        pytest.param(
            make_pdf_revision(make_page_objects(1) | {2: b"<< /Kids [2 0 R] >>"}),
            None,
            id="circular",
        ),
        pytest.param(
            make_pdf_revision({1: make_page_objects(1)[1]}), None, id="no tree"
        ),
        pytest.param(make_pdf(3)[:150], None, id="cut off"),
        pytest.param(b"", None, id="empty"),
    ],
)
def test_page_count(content, pages):
    assert count_pages(content) == pages


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sampled_from([make_pdf(2), make_compressed_pdf(NESTED_PAGE_TREE)]),
    st.integers(0, 500),
    st.binary(max_size=6),
    st.integers(0, 6),
)
def test_page_count_does_not_raise_on_corrupt_pdf(
    content, offset, inserted_bytes, removed_count
):
    pages = count_pages(
        content[:offset] + inserted_bytes + content[offset + removed_count :]
    )
    assert pages is None or pages >= 0


@pytest.mark.parametrize(
    "stored, text",
    [
        ("7.0", "7"),
        ("-0.0", "0"),
        ("7.0000001E7", "70000001"),
        ("1E+21", "1" + "0" * 21),
        ("1e-5", "0.00001"),
        ("0.10000000000000001", "0.1"),
        ("123456789012345678", "123456789012345678"),
        ("-2.50", "-2.5"),
    ],
)
def test_format_number(stored, text):
    assert format_number(stored) == text


def test_parses_all_cell_types():
    shared_strings = "<si><t> a&#10;</t></si><si><r><t>ri</t></r><r><rPr/><t>ch_x000D_</t></r><rPh><t>hint</t></rPh></si><si/>"
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="D1" t="b"><v>1</v></c>'
        '<c t="str"><f>A1</f><v>f</v></c></row>'
        '<row r="3"><c r="A3"/><c r="B3" t="s"><v>2</v></c></row>'
        '<row><c r="AB4" t="e"><v>#N/A</v></c></row>'
    )
    assert list(
        read_first_sheet_rows(make_workbook_from_xml(rows_xml, shared_strings))
    ) == [
        (1, [" a\n", "rich\r", "", "1", "f"]),
        (4, [""] * 27 + ["#N/A"]),
    ]


def test_reads_all_rows_from_large_workbook_and_none_from_corrupt_workbooks(spark):
    row_count = ROWS_IN_MEMORY + ROWS_PER_BLOCK + 1
    files = spark.createDataFrame(
        [
            ("long", make_workbook([["n"], *([n] for n in range(row_count))])),
            (
                "damaged",
                make_workbook_from_xml(
                    "<row><c><v>1</v></c></row>" * 2
                    + '<row><c t="s"><v>9</v></c></row>'
                ),
            ),
            (
                "unclosed",
                make_workbook_from_xml("<row><c><v>1</v></c></row>" * 2 + "<!--"),
            ),
        ],
        "file_path string, file_bytes binary",
    )
    blocks = read_workbooks(files)
    assert_same_rows(
        get_first_blocks(blocks),
        [("long", ["n"]), ("damaged", None), ("unclosed", None)],
    )
    assert_same_rows(
        explode_rows(blocks),
        [("long", ["n"], n + 2, [str(n)]) for n in range(row_count)],
    )


def test_csv_round_trip_preserves_cells(spark, tmp_path, as_if_large):
    lines = [
        ["h"],
        [""],
        [" a ", 'say "hi"', "x,y"],
        ["two\r\nlines", "\n", "😀"],
        ["", ""],
        ["z" * 200_000],
    ]
    rows = [
        (f"d/{name}.csv", position, cells)
        for name in "ab"
        for position, cells in enumerate(lines)
    ]
    Outbox(tmp_path.as_uri()).write_csv_files(
        spark.createDataFrame(
            rows[::-1], "target_path string, position int, cells array<string>"
        )
    )
    files = spark.createDataFrame(
        list(read_sent_files(tmp_path).items()), "file_path string, file_bytes binary"
    )
    assert_same_rows(
        explode_rows(read_csv_files(files)).drop("headers"),
        [row for row in rows if row[1]],
    )


def test_outbox_prevents_path_traversal_and_warehouse_writes(spark, tmp_path):
    targets = [
        "../a",
        "/b",
        "x/../../c",
        f"./{WAREHOUSE}/tables/d",
        "n\0l/e",
        "é" * 200 + "/f",
        "g.gz",
    ]
    files = spark.createDataFrame(
        [(path, path.encode()) for path in targets],
        "target_path string, file_bytes binary",
    )
    Outbox((tmp_path / "root").as_uri()).write_files(files)
    assert sorted(read_sent_files(tmp_path / "root").values()) == sorted(
        target.encode() for target in targets
    )
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == len(targets)
