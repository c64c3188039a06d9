"""Per-passenger feature queries over both manifests stacked.

Each job reads ``manifest_train`` and ``manifest_test`` under ``data_dir``, keeps one
row per distinct PassengerId (the labelled row wins), and returns one feature family
keyed by PassengerId. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions.missing import clean_double
from steerage.operators.encode import one_hot_long
from steerage.operators.scale import fit_standard_scaler, standard_scale
from steerage.plans.features import (
    embarked_mode as _embarked_mode,
    fare_bin_edges,
    stacked_rows,
    with_codes,
    with_embarked_filled,
    with_fare_band,
    with_fare_bins,
    with_fare_per_head,
)
from steerage.plans.expected_sql import ROW_FEATURES_CTE, STACK_CTE
from steerage.session import materialized
from steerage.sources.manifest import MANIFEST_COLUMNS, load_stack


def manifest_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """All manifest columns as stored, one row per passenger, with ``is_train``."""
    return load_stack(spark, data_dir).select(*MANIFEST_COLUMNS, "is_train")


MANIFEST_STACK_SQL = STACK_CTE + """
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, is_train
FROM stack"""


def title_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title after the comma and the single title word, per passenger."""
    return stacked_rows(spark, data_dir).select("PassengerId", "title_after_comma", "title_word")


TITLE_EXTRACT_SQL = ROW_FEATURES_CTE + """
SELECT PassengerId, title_after_comma, title_word FROM rowf"""


def title_group_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title group (by the text after the comma) and title code (by the title word)."""
    return stacked_rows(spark, data_dir).select("PassengerId", "title_group", "title_code")


TITLE_GROUP_CODES_SQL = ROW_FEATURES_CTE + """
SELECT PassengerId, title_group, CAST(title_code AS INTEGER) AS title_code FROM groupf"""


def name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name length in code points and the lower-cased surname key."""
    return stacked_rows(spark, data_dir).select("PassengerId", "name_length", "surname_key")


NAME_FEATURES_SQL = ROW_FEATURES_CTE + """
SELECT PassengerId, name_length, surname_key FROM rowf"""


def cabin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deck letter, parity of the first cabin number and the has-cabin flag."""
    return stacked_rows(spark, data_dir).select("PassengerId", "deck", "cabin_parity", "has_cabin")


CABIN_FEATURES_SQL = ROW_FEATURES_CTE + """
SELECT PassengerId, deck, cabin_parity, has_cabin FROM rowf"""


def ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket prefix, its first-appearance code and the ticket read as a number."""
    rows = stacked_rows(spark, data_dir)
    coded = with_codes(rows.select("PassengerId", "ticket_prefix", "ticket_number"), first={"ticket_prefix": "ticket_prefix_code"})
    return coded.select("PassengerId", "ticket_prefix", "ticket_prefix_code", "ticket_number")


TICKET_FEATURES_SQL = STACK_CTE + r""", t AS (
  SELECT PassengerId, Ticket,
    CASE WHEN regexp_matches(regexp_extract(Ticket, '^\s*(\S+)', 1), '^[0-9]+$') THEN 'U0'
         ELSE regexp_extract(Ticket, '^\s*(\S+)', 1) END AS ticket_prefix,
    CASE WHEN regexp_matches(Ticket, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
         THEN CAST(trim(Ticket) AS DOUBLE) ELSE 0.0 END AS ticket_number
  FROM stack
), v AS (
  SELECT ticket_prefix, CAST(row_number() OVER (ORDER BY min(PassengerId)) - 1 AS INTEGER) AS code
  FROM t WHERE ticket_prefix IS NOT NULL GROUP BY ticket_prefix
)
SELECT PassengerId, t.ticket_prefix, coalesce(v.code, -1) AS ticket_prefix_code, ticket_number
FROM t LEFT JOIN v USING (ticket_prefix)"""


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family size, category, sorted category code and right-closed size bin."""
    return stacked_rows(spark, data_dir).select(
        "PassengerId", "family_size", "family_category", "family_code", "family_size_bin"
    )


FAMILY_FEATURES_SQL = ROW_FEATURES_CTE + """
SELECT PassengerId, family_size, family_category,
  CASE family_category WHEN 'Large_Family' THEN 0 WHEN 'Single' THEN 1 WHEN 'Small_Family' THEN 2 END
    AS family_code,
  family_size_bin
FROM groupf"""


def person_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child, adult woman or adult man, with one indicator column each."""
    return stacked_rows(spark, data_dir).select("PassengerId", "person", "child", "female_adult", "male_adult")


PERSON_TYPE_SQL = ROW_FEATURES_CTE + """
SELECT PassengerId, person,
  CASE WHEN person = 'child' THEN 1 ELSE 0 END AS child,
  CASE WHEN person = 'female_adult' THEN 1 ELSE 0 END AS female_adult,
  CASE WHEN person = 'male_adult' THEN 1 ELSE 0 END AS male_adult
FROM rowf"""


def fare_per_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare filled with the class mean, the ticket's member count and the per-head share."""
    df = with_fare_per_head(load_stack(spark, data_dir))
    return df.select("PassengerId", "fare_filled", "ticket_members", "fare_per_head")


FARE_PER_HEAD_SQL = ROW_FEATURES_CTE + """
SELECT PassengerId, fare_filled, ticket_members, fare_per_head FROM fare"""


def fare_class_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-head fare against the class mean: Low or High band and its sorted code."""
    df = with_fare_band(with_fare_per_head(load_stack(spark, data_dir)))
    return df.select("PassengerId", "class_mean", "fare_band", "fare_band_code")


FARE_CLASS_BAND_SQL = ROW_FEATURES_CTE + """, band AS (
  SELECT f.PassengerId, m.class_mean,
    CASE WHEN f.fare_per_head IS NULL THEN NULL
         ELSE 'Pclass' || CAST(f.Pclass AS VARCHAR) ||
              CASE WHEN f.fare_per_head <= m.class_mean THEN '_Low' ELSE '_High' END END AS fare_band
  FROM fare f JOIN (SELECT Pclass, avg(fare_per_head) AS class_mean FROM fare GROUP BY Pclass) m USING (Pclass)
)
SELECT PassengerId, class_mean, fare_band,
  CASE fare_band WHEN 'Pclass1_High' THEN 0 WHEN 'Pclass1_Low' THEN 1 WHEN 'Pclass2_High' THEN 2
    WHEN 'Pclass2_Low' THEN 3 WHEN 'Pclass3_High' THEN 4 WHEN 'Pclass3_Low' THEN 5 END AS fare_band_code
FROM band"""


def fare_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-frequency bins of the per-head fare with exact interpolated edges."""
    df = materialized(with_fare_per_head(load_stack(spark, data_dir)).select("PassengerId", "fare_per_head"))
    edges = fare_bin_edges(df)
    binned = with_codes(with_fare_bins(df, edges), first={"fare_bin": "fare_bin_id"})
    return binned.select("PassengerId", "fare_bin", "fare_bin_id", "edges")


FARE_QUANTILE_BINS_SQL = ROW_FEATURES_CTE + """, e AS (
  SELECT quantile_cont(fare_per_head, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS edges FROM fare
), b AS (
  SELECT PassengerId, edges,
    CASE WHEN fare_per_head IS NULL THEN NULL
         WHEN fare_per_head <= edges[2] THEN 0 WHEN fare_per_head <= edges[3] THEN 1
         WHEN fare_per_head <= edges[4] THEN 2 WHEN fare_per_head <= edges[5] THEN 3
         WHEN fare_per_head <= edges[6] THEN 4 END AS fare_bin
  FROM fare, e
), v AS (
  SELECT fare_bin, CAST(row_number() OVER (ORDER BY min(PassengerId)) - 1 AS INTEGER) AS code
  FROM b WHERE fare_bin IS NOT NULL GROUP BY fare_bin
)
SELECT PassengerId, b.fare_bin, coalesce(v.code, -1) AS fare_bin_id, edges
FROM b LEFT JOIN v USING (fare_bin)"""


def fare_quantile_bins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five per-head fare bins with approximate inner edges, for very large inputs."""
    df = materialized(with_fare_per_head(load_stack(spark, data_dir)).select("PassengerId", "fare_per_head"))
    edges = fare_bin_edges(df, approx=True)
    return with_fare_bins(df, edges).select("PassengerId", "fare_bin", "edges")


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, per-head fare and name length standardized with population statistics."""
    rows = with_fare_per_head(stacked_rows(spark, data_dir))
    df = materialized(rows.select("PassengerId", clean_double(F.col("Age")).alias("Age"), "fare_per_head", "name_length"))
    stats = fit_standard_scaler(df, ["Age", "fare_per_head", "name_length"])
    scaled = standard_scale(
        df, stats, {"Age": "age_scaled", "fare_per_head": "fare_scaled", "name_length": "name_length_scaled"}
    )
    return scaled.select("PassengerId", "age_scaled", "fare_scaled", "name_length_scaled")


STANDARD_SCALE_SQL = ROW_FEATURES_CTE + """, s AS (
  SELECT avg(age_clean) AS am, stddev_pop(age_clean) AS asd,
         avg(fare_per_head) AS fm, stddev_pop(fare_per_head) AS fsd,
         avg(name_length) AS nm, stddev_pop(name_length) AS nsd
  FROM fare
)
SELECT PassengerId,
  CASE WHEN age_clean IS NULL THEN NULL WHEN asd = 0 THEN 0.0 ELSE (age_clean - am) / asd END AS age_scaled,
  CASE WHEN fare_per_head IS NULL THEN NULL WHEN fsd = 0 THEN 0.0 ELSE (fare_per_head - fm) / fsd END AS fare_scaled,
  CASE WHEN name_length IS NULL THEN NULL WHEN nsd = 0 THEN 0.0 ELSE (name_length - nm) / nsd END AS name_length_scaled
FROM fare, s"""


def embarked_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent stored port over all passengers, the fill value for missing ports."""
    return _embarked_mode(load_stack(spark, data_dir))


EMBARKED_MODE_SQL = STACK_CTE + """
SELECT Embarked, count(*) AS n FROM stack WHERE Embarked IS NOT NULL
GROUP BY Embarked ORDER BY n DESC, Embarked LIMIT 1"""


def embarked_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode-filled port, its first-appearance code, and the sorted code of the stored port."""
    df = with_embarked_filled(load_stack(spark, data_dir).select("PassengerId", "Embarked"))
    coded = with_codes(df, first={"embarked_filled": "embarked_code"}, sorted_={"Embarked": "embarked_sorted_code"})
    return coded.select("PassengerId", "embarked_filled", "embarked_code", "embarked_sorted_code")


EMBARKED_ENCODING_SQL = STACK_CTE + """, m AS (
  SELECT Embarked AS mode_value FROM stack WHERE Embarked IS NOT NULL
  GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1
), f AS (
  SELECT PassengerId, Embarked, coalesce(Embarked, mode_value) AS embarked_filled FROM stack, m
), v1 AS (
  SELECT embarked_filled, CAST(row_number() OVER (ORDER BY min(PassengerId)) - 1 AS INTEGER) AS c1
  FROM f WHERE embarked_filled IS NOT NULL GROUP BY embarked_filled
), v2 AS (
  SELECT Embarked, CAST(row_number() OVER (ORDER BY Embarked) - 1 AS INTEGER) AS c2
  FROM (SELECT DISTINCT Embarked FROM f WHERE Embarked IS NOT NULL)
)
SELECT PassengerId, f.embarked_filled, coalesce(c1, -1) AS embarked_code, coalesce(c2, -1) AS embarked_sorted_code
FROM f LEFT JOIN v1 USING (embarked_filled) LEFT JOIN v2 ON f.Embarked = v2.Embarked"""


def categorical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-appearance codes of Sex, Pclass and title group; sorted code of the deck."""
    df = stacked_rows(spark, data_dir).select("PassengerId", "Sex", "Pclass", "title_group", "deck")
    coded = with_codes(
        df,
        first={"Sex": "sex_code", "Pclass": "pclass_code", "title_group": "title_group_code"},
        sorted_={"deck": "deck_code"},
    )
    return coded.select("PassengerId", "sex_code", "pclass_code", "title_group_code", "deck_code")


CATEGORICAL_CODES_SQL = ROW_FEATURES_CTE + """, vs AS (
  SELECT Sex, CAST(row_number() OVER (ORDER BY min(PassengerId)) - 1 AS INTEGER) AS c
  FROM groupf WHERE Sex IS NOT NULL GROUP BY Sex
), vp AS (
  SELECT Pclass, CAST(row_number() OVER (ORDER BY min(PassengerId)) - 1 AS INTEGER) AS c
  FROM groupf WHERE Pclass IS NOT NULL GROUP BY Pclass
), vt AS (
  SELECT title_group, CAST(row_number() OVER (ORDER BY min(PassengerId)) - 1 AS INTEGER) AS c
  FROM groupf WHERE title_group IS NOT NULL GROUP BY title_group
), vd AS (
  SELECT deck, CAST(row_number() OVER (ORDER BY deck) - 1 AS INTEGER) AS c
  FROM (SELECT DISTINCT deck FROM groupf WHERE deck IS NOT NULL)
)
SELECT g.PassengerId, coalesce(vs.c, -1) AS sex_code, coalesce(vp.c, -1) AS pclass_code,
       coalesce(vt.c, -1) AS title_group_code, coalesce(vd.c, -1) AS deck_code
FROM groupf g LEFT JOIN vs ON g.Sex = vs.Sex LEFT JOIN vp ON g.Pclass = vp.Pclass
LEFT JOIN vt ON g.title_group = vt.title_group LEFT JOIN vd ON g.deck = vd.deck"""


INDICATOR_PREFIXES = {
    "embarked_filled": "Embarked", "Sex": "Sex", "title_group": "Title", "fare_band": "Fare_band", "family_category": "Family"
}


def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form 0/1 indicators of port, sex, title group, fare band and family category."""
    rows = stacked_rows(spark, data_dir)
    banded = with_embarked_filled(with_fare_band(with_fare_per_head(rows)))
    df = materialized(banded.select("PassengerId", *INDICATOR_PREFIXES))
    return one_hot_long(df, "PassengerId", INDICATOR_PREFIXES)


ONE_HOT_INDICATORS_SQL = ROW_FEATURES_CTE + """, m AS (
  SELECT Embarked AS mode_value FROM stack WHERE Embarked IS NOT NULL
  GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1
), band AS (
  SELECT f.*, coalesce(f.Embarked, m.mode_value) AS embarked_filled,
    CASE WHEN f.fare_per_head IS NULL THEN NULL
         ELSE 'Pclass' || CAST(f.Pclass AS VARCHAR) ||
              CASE WHEN f.fare_per_head <= cm.class_mean THEN '_Low' ELSE '_High' END END AS fare_band
  FROM fare f JOIN (SELECT Pclass, avg(fare_per_head) AS class_mean FROM fare GROUP BY Pclass) cm USING (Pclass), m
), src AS (
  SELECT PassengerId, 'Embarked' AS prefix, embarked_filled AS v FROM band
  UNION ALL SELECT PassengerId, 'Sex', Sex FROM band
  UNION ALL SELECT PassengerId, 'Title', title_group FROM band
  UNION ALL SELECT PassengerId, 'Fare_band', fare_band FROM band
  UNION ALL SELECT PassengerId, 'Family', family_category FROM band
), vocab AS (SELECT DISTINCT prefix, v AS value FROM src WHERE v IS NOT NULL)
SELECT s.PassengerId, vocab.prefix || '_' || vocab.value AS feature,
  CASE WHEN s.v = vocab.value THEN 1 ELSE 0 END AS value
FROM src s JOIN vocab ON s.prefix = vocab.prefix"""
