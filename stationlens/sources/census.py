"""Census API responses: one row per county request, body = JSON array of arrays.

The first inner array names the columns, every later one is a tract. Values are
matched to names (never to positions), so a response that orders its columns
differently still parses. Failed requests (non-200, null or plain-text bodies)
contribute nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.functions.census import CENSUS_VARIABLES, TRACT_KEYS

RESPONSE_JSON = "body array<array<string>>"


def parsed_body(body: Column | str = "body") -> Column:
    """The body as array<array<string>>, NULL when it is not such JSON.

    The parser ignores text after a complete value; as a field of an object,
    a body with such text is malformed.
    """
    text = F.col(body) if isinstance(body, str) else body
    return F.from_json(F.concat(F.lit('{"body":'), text, F.lit("}")), RESPONSE_JSON)["body"]


def explode_tract_rows(responses: DataFrame) -> DataFrame:
    """Every tract row of every usable response, with fetch time and request id.

    Columns: request_id, fetched_at, state, county, tract and the 48 variables
    as text. JSON nulls stay NULL; nothing is converted or trimmed. Each
    body is parsed once, and the position of every wanted name in its header
    is looked up once per response, not once per tract row.
    """
    wanted = TRACT_KEYS + CENSUS_VARIABLES
    ok = (responses.where(F.col("http_status") == 200)
          .select("request_id", "fetched_at", parsed_body("body").alias("_json")))
    header = F.element_at("_json", 1)
    positions = [F.array_position(header, F.lit(name)).cast("int").alias(f"_i{k}")
                 for k, name in enumerate(wanted)]
    # A NULL or header-only body explodes to no rows.
    data_rows = F.slice("_json", 2, F.greatest(F.size("_json") - 1, F.lit(0)))
    rows = ok.select("request_id", "fetched_at", *positions,
                     F.explode(data_rows).alias("_row"))
    values = [F.when(F.col(f"_i{k}") > 0, F.try_element_at("_row", F.col(f"_i{k}"))).alias(name)
              for k, name in enumerate(wanted)]
    return rows.select("request_id", "fetched_at", *values)


def latest_tract_rows(responses: DataFrame) -> DataFrame:
    """One text row per (state, county, tract): the row of the latest fetch.

    Ties on fetch time go to the larger request id; repeated identical
    responses are harmless. Aggregation is partial on the map side, so a county
    fetched many times does not concentrate in one task.
    """
    rows = explode_tract_rows(responses).where(
        F.col("state").isNotNull() & F.col("county").isNotNull() & F.col("tract").isNotNull())
    latest = rows.groupBy(*TRACT_KEYS).agg(
        F.max_by(F.struct(*CENSUS_VARIABLES),
                 F.struct("fetched_at", "request_id")).alias("_v"))
    return latest.select(*TRACT_KEYS, *[F.col("_v").getField(v).alias(v)
                                         for v in CENSUS_VARIABLES])
