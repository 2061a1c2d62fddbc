"""DuckDB reference queries for the jobs in :mod:`quayside.plans.features`."""

from quayside.plans.common_sql import body_field, parse_double, known, parse_integer


def _mode(column: str, table: str = "passengers") -> str:
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _median(column: str, table: str = "passengers") -> str:
    return f"(SELECT median({known(column)}) FROM {table})"


_FITTED_STATS_CTE = f"""
learned AS (
    SELECT {_median("age")} AS age_median, {_median("fare")} AS fare_median, {_mode("embarked")} AS embarked_mode,
           list_sort(list_distinct(list(sex))) AS sexes, list_sort(list_distinct(list(embarked))) AS ports
    FROM passengers
)"""

COERCED_REQUESTS = f"""
WITH typed AS (
    SELECT DISTINCT seq, {parse_integer(body_field("Pclass"))} AS pclass, {body_field("Sex")} AS sex,
           {parse_double(body_field("Age"))} AS age, {parse_integer(f"coalesce({body_field('SibSp')}, '0')")} AS sibsp,
           {parse_integer(f"coalesce({body_field('Parch')}, '0')")} AS parch,
           {parse_double(body_field("Fare"))} AS fare,
           {body_field("Embarked")} AS embarked,
           if(TRY(json_type(body)) = 'OBJECT', nullif(concat_ws(', ',
               if(pclass IS NULL, 'Pclass', NULL), if(sex IS NULL, 'Sex', NULL),
               if(age IS NULL AND {body_field("Age")} IS NOT NULL, 'Age', NULL),
               if(sibsp IS NULL, 'SibSp', NULL), if(parch IS NULL, 'Parch', NULL),
               if(fare IS NULL AND {body_field("Fare")} IS NOT NULL, 'Fare', NULL)), ''), 'body') AS bad_fields
    FROM api_requests WHERE op = 'predict'
)
SELECT seq, true AS accepted, bad_fields, pclass, sex, age, sibsp, parch, fare, embarked
FROM typed WHERE bad_fields IS NULL
UNION ALL BY NAME
SELECT seq, false AS accepted, bad_fields FROM typed WHERE bad_fields IS NOT NULL"""

FOLDS = """
WITH dealt AS (SELECT survived, (row_number() OVER (ORDER BY survived) - 1) % 5 AS fold FROM passengers)
SELECT passenger_id, survived, fold::INT AS fold
FROM (SELECT *, row_number() OVER (PARTITION BY survived ORDER BY fold) AS place FROM dealt)
JOIN (SELECT *, row_number() OVER (PARTITION BY survived ORDER BY passenger_id) AS place FROM passengers)
USING (survived, place)"""

MEDIAN_IMPUTED = f"""
WITH {_FITTED_STATS_CTE}
SELECT passenger_id, coalesce({known("age")}, age_median) AS age,
       coalesce({known("fare")}, fare_median) AS fare,
       {known("age")} IS NULL AS age_filled, age_median, fare_median
FROM passengers, learned"""

ONE_HOT_REQUESTS = f"""
WITH {_FITTED_STATS_CTE}
SELECT seq, sex, coalesce(embarked, embarked_mode) AS embarked, [(each = sex)::INT FOR each IN sexes] AS sex_indicators,
       [(each = coalesce(embarked, embarked_mode))::INT FOR each IN ports] AS embarked_indicators
FROM ({COERCED_REQUESTS}), learned WHERE accepted"""

FEATURE_MATRIX = f"""
WITH {_FITTED_STATS_CTE}
SELECT passenger_id, survived,
       [coalesce({known("age")}, age_median), coalesce({known("fare")}, fare_median)]
       || [(each = sex)::DOUBLE FOR each IN sexes]
       || [(each = coalesce(embarked, embarked_mode))::DOUBLE FOR each IN ports]
       || [pclass, sibsp, parch]::DOUBLE[] AS features
FROM passengers, learned"""

_MODE_COLUMNS = ("sex", "embarked", "pclass", "sibsp", "parch")
_TRAINING_FOLDS = "(SELECT * FROM folded WHERE fold != held_out)"

FOLD_FILL_VALUES = f"""
WITH folded AS (SELECT * FROM passengers JOIN ({FOLDS}) USING (passenger_id))
SELECT held_out::INT AS fold, (SELECT count(*) FROM {_TRAINING_FOLDS}) AS train_rows,
       {", ".join(f"{_median(name, _TRAINING_FOLDS)} AS {name}_median" for name in ("age", "fare"))},
       {", ".join(f"{_mode(name, _TRAINING_FOLDS)} AS {name}_mode" for name in _MODE_COLUMNS)}
FROM range(5) AS _(held_out)"""
