"""Queries that build the star schema and run dashboard-style reads against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerolake.concurrency import run_concurrently
from aerolake.operators import gold, star
from aerolake.plans import end_to_end, inspection
from aerolake.plans.refresh import refresh
from aerolake.queries.extracts import Extracts
from aerolake.queries.silver import SILVER_SQL, SILVER_WITH_LANDED_SQL
from aerolake.schemas import COUNTRIES, DENSITY, TRAFFIC


def _airborne_mean_sql(column: str, scale: int, rounding_step: int) -> str:
    """Build SQL for the mean of ``column`` over airborne rows, using fixed-point arithmetic.

    Values are multiplied by ``scale`` and summed as integers. The mean is rounded half away
    from zero to a multiple of ``rounding_step`` (in scaled units), then scaled back.
    """
    scaled_sum = (
        f"sum(CAST(round({column} * {scale}) AS HUGEINT)) FILTER (NOT on_ground)"
    )
    divisor = f"({rounding_step} * count({column}) FILTER (NOT on_ground))"
    return f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})) / {scale // rounding_step}"


def layers_sql(silver_query: str = SILVER_SQL) -> str:
    """Build a WITH clause that defines ``silver`` and the five gold tables."""
    return f"""
        WITH silver AS ({silver_query}),
        trafego_por_hora AS (
            SELECT ingest_date, hour, regiao_aprox,
                   count(*) AS total_observacoes, count(DISTINCT icao24) AS aeronaves_distintas,
                   count(nullif(on_ground, true)) AS em_voo, count(nullif(on_ground, false)) AS em_solo,
                   {_airborne_mean_sql("altitude_m", 1000, 1000)} AS altitude_media_m,
                   {_airborne_mean_sql("velocidade_kmh", 10, 1)} AS velocidade_media_kmh
            FROM silver GROUP BY ALL
        ), densidade_por_regiao AS (
            SELECT regiao_aprox, ingest_date, hour, total_observacoes AS observacoes,
                   aeronaves_distintas, altitude_media_m
            FROM trafego_por_hora
        ), ranking_paises AS (
            SELECT origin_country, ingest_date, regiao_aprox,
                   count(*) AS observacoes, count(DISTINCT icao24) AS aeronaves_distintas
            FROM silver GROUP BY ALL
        ), dim_data AS (
            SELECT DISTINCT ingest_date, ingest_date AS data, dayofweek(ingest_date) AS dia_semana_num FROM silver
        ), dim_regiao AS (SELECT DISTINCT regiao_aprox FROM silver)
    """


LAYERS_SQL = layers_sql()


def _write_and_read_back(
    extracts: Extracts, table_name: str, df: DataFrame
) -> DataFrame:
    table = extracts.empty_lake().gold[table_name]
    table.overwrite(df)
    return table.read()


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly traffic fact table and read it back."""
    extracts = Extracts(spark, data_dir)
    return _write_and_read_back(
        extracts, TRAFFIC, gold.hourly_traffic(extracts.silver())
    )


HOURLY_TRAFFIC_SQL = f"{LAYERS_SQL} FROM trafego_por_hora"


def region_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the region density fact table and read it back."""
    extracts = Extracts(spark, data_dir)
    return _write_and_read_back(
        extracts, DENSITY, gold.region_density(gold.hourly_traffic(extracts.silver()))
    )


REGION_DENSITY_SQL = f"{LAYERS_SQL} FROM densidade_por_regiao"


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country ranking fact table and read it back."""
    extracts = Extracts(spark, data_dir)
    return _write_and_read_back(
        extracts, COUNTRIES, gold.country_ranking(extracts.silver(measures=False))
    )


COUNTRY_RANKING_SQL = f"{LAYERS_SQL} FROM ranking_paises"


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates in silver with their day of the week."""
    return gold.date_dimension(Extracts(spark, data_dir).silver(measures=False))


DATE_DIMENSION_SQL = f"{LAYERS_SQL} FROM dim_data"


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct regions in silver."""
    return gold.region_dimension(Extracts(spark, data_dir).silver(measures=False))


REGION_DIMENSION_SQL = f"{LAYERS_SQL} FROM dim_regiao"


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five stored gold tables, with rows numbered in report order."""
    return star.union_in_report_order(
        Extracts(spark, data_dir).lake_with_gold().read_gold()
    )


ORDERED_GOLD_SQL = f"""
    {LAYERS_SQL}
    SELECT gold_table,
           row_number() OVER (
               PARTITION BY gold_table
               ORDER BY ingest_date, hour,
                        CASE gold_table WHEN 'densidade_por_regiao' THEN observacoes
                                        WHEN 'ranking_paises' THEN aeronaves_distintas END DESC,
                        origin_country NULLS LAST, regiao_aprox) AS row_no,
           {", ".join(star.FACT_COLUMNS + star.DATE_COLUMNS)}
    FROM (
        SELECT 'trafego_por_hora' AS gold_table, *, total_observacoes AS observacoes FROM trafego_por_hora
        UNION ALL BY NAME SELECT 'densidade_por_regiao' AS gold_table, * FROM densidade_por_regiao
        UNION ALL BY NAME SELECT 'ranking_paises' AS gold_table, * FROM ranking_paises
        UNION ALL BY NAME SELECT 'dim_data' AS gold_table, * FROM dim_data
        UNION ALL BY NAME SELECT 'dim_regiao' AS gold_table, * FROM dim_regiao
    )
"""


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the bronze table and return row and observation counts per table."""
    return refresh(Extracts(spark, data_dir).lake_with_bronze())


LAYER_SIZES_SQL = f"""
    {LAYERS_SQL}
    SELECT layer, table_name, row_count, CAST(observations AS BIGINT) AS observations FROM (
        SELECT 'silver', 'aircraft_states', count(*), count(*) FROM silver
        UNION ALL SELECT 'gold', 'trafego_por_hora', count(*), coalesce(sum(total_observacoes), 0)
            FROM trafego_por_hora
        UNION ALL SELECT 'gold', 'densidade_por_regiao', count(*), coalesce(sum(observacoes), 0)
            FROM densidade_por_regiao
        UNION ALL SELECT 'gold', 'ranking_paises', count(*), coalesce(sum(observacoes), 0) FROM ranking_paises
        UNION ALL SELECT 'gold', 'dim_data', count(*), NULL FROM dim_data
        UNION ALL SELECT 'gold', 'dim_regiao', count(*), NULL FROM dim_regiao
    ) AS sizes(layer, table_name, row_count, observations)
"""


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, adding the landed snapshots to existing bronze, and return the traffic fact table."""
    extracts = Extracts(spark, data_dir)
    lake, landing_dir = run_concurrently(
        spark, extracts.lake_with_bronze, extracts.landing_folder
    )
    end_to_end.landing_to_gold(lake, landing_dir)
    return lake.gold[TRAFFIC].read()


TRAFFIC_WITH_LANDED_SQL = f"{layers_sql(SILVER_WITH_LANDED_SQL)} FROM trafego_por_hora"


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity, then join the three stored fact tables to their dimensions."""
    tables = Extracts(spark, data_dir).lake_with_gold().read_gold()
    star.verify_relationships(tables)
    return star.join_dimensions(tables)


STAR_JOIN_SQL = f"""
    SELECT gold_table AS fact, * EXCLUDE (gold_table, row_no)
           REPLACE (ingest_date AS data, dayofweek(ingest_date) AS dia_semana_num)
    FROM ({ORDERED_GOLD_SQL}) WHERE observacoes IS NOT NULL
"""


def star_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three stored fact tables, filtered to weekends in the Sudeste and Sul regions."""
    tables = Extracts(spark, data_dir).lake_with_gold().read_gold()
    is_weekend = col("dia_semana_num").isin(0, 6)
    return star.union_facts(
        star.filter_facts(tables, dates=is_weekend, regions=["Sudeste", "Sul"])
    )


STAR_SLICE_SQL = f"""
    SELECT * EXCLUDE (data, dia_semana_num) FROM ({STAR_JOIN_SQL})
    WHERE dia_semana_num IN (0, 6) AND regiao_aprox IN ('Sudeste', 'Sul')
"""


def latest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the traffic fact table."""
    return star.latest_traffic(gold.hourly_traffic(Extracts(spark, data_dir).silver()))


LATEST_TRAFFIC_SQL = f"""
    SELECT row_number() OVER (ORDER BY ingest_date DESC, hour DESC, regiao_aprox) AS row_no,
           * EXCLUDE (regiao_aprox)
    FROM ({HOURLY_TRAFFIC_SQL}) QUALIFY row_no <= 10
"""


def _totals_sql(fact_query: str, group_key: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY sum(observacoes) DESC, {group_key} NULLS LAST) AS row_no, {group_key},
               CAST(sum(observacoes) AS BIGINT) AS observacoes,
               CAST(sum(aeronaves_distintas) AS BIGINT) AS soma_aeronaves
        FROM ({fact_query}) GROUP BY {group_key}
    """


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the density fact table into all-time totals per region."""
    return star.region_totals(
        gold.region_density(gold.hourly_traffic(Extracts(spark, data_dir).silver()))
    )


REGION_TOTALS_SQL = _totals_sql(REGION_DENSITY_SQL, "regiao_aprox")


def top_countries_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most observations in the country ranking fact table."""
    return star.top_countries(
        gold.country_ranking(Extracts(spark, data_dir).silver(measures=False))
    )


TOP_COUNTRIES_GOLD_SQL = (
    _totals_sql(COUNTRY_RANKING_SQL, "origin_country") + " QUALIFY row_no <= 10"
)


def inspect_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three sections of the gold report from the stored fact tables."""
    return inspection.inspect_gold(Extracts(spark, data_dir).lake_with_gold()).sections


GOLD_REPORT_SQL = f"""
    SELECT * EXCLUDE (observacoes, soma_aeronaves), observacoes, soma_aeronaves FROM (
        SELECT 'latest_traffic' AS section, * FROM ({LATEST_TRAFFIC_SQL})
        UNION ALL BY NAME SELECT 'region_totals' AS section, * FROM ({REGION_TOTALS_SQL})
        UNION ALL BY NAME SELECT 'top_countries' AS section, * FROM ({TOP_COUNTRIES_GOLD_SQL})
    )
"""
