"""Read column metadata from Parquet file footers."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_CONCURRENT_READS = 32


def read_columns_by_file(
    spark: SparkSession, file_uris: Iterable[str]
) -> dict[str, list[str]]:
    """Return each file's column names, keyed by URI, without reading any row data.

    Spark's reader does not expose per-file schemas: it either uses one footer or merges them all into one schema.
    """
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri_cls = jvm.java.net.URI
    path_cls = jvm.org.apache.hadoop.fs.Path
    reader_cls = jvm.org.apache.parquet.hadoop.ParquetFileReader
    skip_row_groups = (
        jvm.org.apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    )
    columns_by_schema: dict[str, list[str]] = {}

    def read_columns(file_uri: str) -> tuple[str, list[str]]:
        schema = (
            reader_cls.readFooter(
                hadoop_conf, path_cls(uri_cls(file_uri)), skip_row_groups
            )
            .getFileMetaData()
            .getSchema()
        )
        if (schema_str := schema.toString()) not in columns_by_schema:
            columns_by_schema[schema_str] = [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]
        return file_uri, columns_by_schema[schema_str]

    with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
        return dict(pool.map(read_columns, file_uris))
