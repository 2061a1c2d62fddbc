"""DuckDB reference SQL for baseline model scoring in :mod:`quayside.plans.survival`."""

from quayside.plans.common_sql import known

BASELINE_SCORES = f"""
SELECT *,
       1 / (1 + exp(-(2.41421356::DOUBLE - 0.03 * coalesce({known("age")}, 28) + 0.002 * fare - 1.1 * pclass
                      - 0.3 * sibsp - 0.1 * parch + if(sex = 'female', 2.5, 0)
                      + CASE embarked WHEN 'C' THEN 0.4 WHEN 'Q' THEN 0.1 ELSE 0 END))) AS probability,
       (probability > 0.5)::INT AS predicted
FROM passengers"""
