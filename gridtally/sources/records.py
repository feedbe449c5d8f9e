"""Raw post records: decoding JSON payloads and encoding posts as records.

A payload counts as a post only when it is exactly one JSON object.  It is
parsed wrapped in ``[`` ``]`` as a JSON array, which makes Spark's JSON reader
reject what it would otherwise half-read: two objects run together, trailing
text after an object, or a record cut off mid-object.  Empty payloads give an
empty array.  A post is therefore the single element of a one-element array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gridtally import schemas
from gridtally.functions.columns import col_of


def decode_json_object(payload: str | Column, fields: StructType = schemas.POST_FIELDS) -> Column:
    """Struct of ``fields`` when the text (or UTF-8 bytes) is one JSON object, else null.

    Missing or null fields become null; ``\\uXXXX`` escapes, surrogate pairs
    included, are decoded; 64-bit ids are read as integers, never via doubles.
    """
    text = col_of(payload).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(fields))
    return F.when(F.size(parsed) == 1, F.element_at(parsed, 1))


def decode_payload(raw: DataFrame, fields: StructType = schemas.POST_FIELDS, alias: str = "post") -> DataFrame:
    """Adds the decoded post of the record's payload as struct column ``alias``.

    The payload is the first column of ``raw``, whatever its name, so that a
    stream source with a ``data`` or a ``value`` column can be used as is.
    """
    return raw.withColumn(alias, decode_json_object(F.col(raw.columns[0]), fields))


def encode_records(df: DataFrame, json_text: str = "value") -> DataFrame:
    """Serialises each post (a JSON object held as text) as a stream record.

    The object is parsed into a ``VARIANT`` and written back, so ``data`` holds
    all of its fields and values, nulls kept, as one JSON object followed by a
    single line feed, in UTF-8.  ``partition_key`` is the author's screen name
    as text, or 'None' when the user or the name is missing.
    """
    post = F.try_parse_json(F.col(json_text))
    data = F.encode(F.concat(F.to_json(post), F.lit("\n")), "UTF-8")
    key = F.coalesce(F.try_variant_get(post, "$.user.screen_name", "string"), F.lit("None"))
    return df.withColumns({"data": data, "partition_key": key})


def read_message_stream(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                        path: str | None = None, schema: StructType | None = None) -> DataFrame:
    """Opens a message stream (a broker connector or files) from its oldest retained record.

    Brokers and their connectors are configured entirely by ``fmt`` and
    ``options``; a file stream needs ``path`` and ``schema``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def read_json_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """A folder of text files holding one JSON post per line, as ``value`` lines."""
    return spark.readStream.text(path) if streaming else spark.read.text(path)
