"""CSV exports of several files: read by each file's own header, in a batch and as a stream. All rows are made up."""

from stratum.plans.exports import RetailExport
from stratum.streaming.orders import export_stream

FILES = {
    "a.csv": 'seller_id,seller_city,seller_state,seller_zip_code_prefix\ns1," São Paulo, ""centro"" ",sp,04000\ns2,"two\nlines\r\nand three",rj,\n',
    "b c.csv": "seller_zip_code_prefix,seller_state,seller_city,seller_id\n00123,mg,NA,s3\n,,,s4\n",
    "only_header.csv": "seller_state,seller_id,seller_city,seller_zip_code_prefix\n",
    "empty.csv": "",
}
ROWS = {("s1", "04000", ' São Paulo, "centro" ', "sp"), ("s2", None, "two\nlines\r\nand three", "rj"), ("s3", "00123", "NA", "mg"), ("s4", None, None, None)}


def write(folder):
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())


def test_columns_are_bound_by_each_files_header(spark, tmp_path):
    write(tmp_path / "src_sellers.csv")
    rows = RetailExport(spark, str(tmp_path)).read("src_sellers").collect()
    assert {tuple(r)[:4] for r in rows} == ROWS and len(rows) == 4
    places = {r.seller_id: r._source_pos for r in rows}
    assert places["s1"] < places["s2"] < places["s3"] < places["s4"]


def test_a_stream_reads_the_same_rows(spark, tmp_path):
    write(tmp_path / "src_sellers.csv")
    stream = export_stream(spark, str(tmp_path), "src_sellers")
    query = stream.writeStream.format("memory").queryName("sellers_from_csv").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = spark.table("sellers_from_csv").collect()
    assert {tuple(r) for r in rows} == ROWS and len(rows) == 4
