"""Schema definitions for the feed and the bronze, silver and gold layers.

Silver and gold keep the Portuguese names that dashboards depend on; see the glossary in the README.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def types_of(schema: StructType, without: tuple[str, ...] = ()) -> dict[str, DataType]:
    """Map column names to data types for ``schema_of``, excluding the columns in ``without``."""
    return {field.name: field.dataType for field in schema if field.name not in without}


# State vector of one aircraft at a point in time. The feed sends the values as an array in this order.
STATE = schema_of(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=ArrayType(INT),
    geo_altitude=DOUBLE,
    squawk=STRING,
    spi=BOOLEAN,
    position_source=INT,
)

LANDED_SNAPSHOT = schema_of(snapshot_id=LONG, ingestion_ts=TIMESTAMP, payload=STRING)
STATE_EVENT = schema_of(event_id=LONG, ingestion_ts=TIMESTAMP, **types_of(STATE))
AREA_SHAPE = schema_of(
    area_id=LONG, area_name=STRING, macro_region=STRING, geometry=STRING
)

_STORED_STATE = types_of(STATE, without=("sensors",))
_INGESTION = {"ingestion_ts": TIMESTAMP, "ingest_date": DATE, "hour": STRING}

BRONZE = schema_of(**_STORED_STATE, api_time=LONG, **_INGESTION)
BRONZE_EVENT = schema_of(event_id=LONG, **_STORED_STATE, **_INGESTION)

SILVER = schema_of(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    altitude_m=DOUBLE,
    velocidade_kmh=DOUBLE,
    rumo_graus=DOUBLE,
    taxa_vertical_ms=DOUBLE,
    on_ground=BOOLEAN,
    **_INGESTION,
    regiao_aprox=STRING,
)

TRAFFIC = "trafego_por_hora"
DENSITY = "densidade_por_regiao"
COUNTRIES = "ranking_paises"
DATES = "dim_data"
REGIONS = "dim_regiao"
FACTS = (TRAFFIC, DENSITY, COUNTRIES)

GOLD = {
    TRAFFIC: schema_of(
        ingest_date=DATE,
        hour=STRING,
        regiao_aprox=STRING,
        total_observacoes=LONG,
        aeronaves_distintas=LONG,
        em_voo=LONG,
        em_solo=LONG,
        altitude_media_m=DOUBLE,
        velocidade_media_kmh=DOUBLE,
    ),
    DENSITY: schema_of(
        regiao_aprox=STRING,
        ingest_date=DATE,
        hour=STRING,
        observacoes=LONG,
        aeronaves_distintas=LONG,
        altitude_media_m=DOUBLE,
    ),
    COUNTRIES: schema_of(
        origin_country=STRING,
        ingest_date=DATE,
        regiao_aprox=STRING,
        observacoes=LONG,
        aeronaves_distintas=LONG,
    ),
    DATES: schema_of(ingest_date=DATE, data=DATE, dia_semana_num=LONG),
    REGIONS: schema_of(regiao_aprox=STRING),
}
