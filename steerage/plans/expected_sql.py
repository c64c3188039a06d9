"""Building blocks of the DuckDB statements that state what the feature queries return.

The statements are written for DuckDB over the manifests registered as views named
``manifest_train``, ``manifest_test`` and ``manifest_lines``; the tests run them next
to the Spark jobs and compare the rows.
"""

# One row per distinct PassengerId of each manifest, and both stacked with the
# labelled row winning when a PassengerId is in both.
STACK_CTE = """
WITH tr AS (
  SELECT * FROM manifest_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
), te AS (
  SELECT * FROM manifest_test
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
), stack AS (
  SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin,
         Embarked, TRUE AS is_train
  FROM tr
  UNION ALL
  SELECT PassengerId, CAST(NULL AS INTEGER), Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare,
         Cabin, Embarked, FALSE
  FROM te WHERE PassengerId NOT IN (SELECT PassengerId FROM tr)
)"""

# Row-level features over the stack, for queries that build on them.
ROW_FEATURES_CTE = STACK_CTE + r""", rowf AS (
  SELECT *,
    CASE WHEN regexp_matches(Name, ', (.*?)\.') THEN regexp_extract(Name, ', (.*?)\.', 1) END
      AS title_after_comma,
    CASE WHEN regexp_matches(Name, ' ([A-Za-z]+)\.') THEN regexp_extract(Name, ' ([A-Za-z]+)\.', 1) END
      AS title_word,
    CAST(length(Name) AS INTEGER) AS name_length,
    lower(split_part(Name, ',', 1)) AS surname_key,
    substr(coalesce(Cabin, '0'), 1, 1) AS deck,
    CASE WHEN Cabin IS NULL OR regexp_extract(Cabin, '([0-9]+)', 1) = '' THEN 0
         WHEN CAST(right(regexp_extract(Cabin, '([0-9]+)', 1), 1) AS INTEGER) % 2 = 0 THEN 2
         ELSE 1 END AS cabin_parity,
    CASE WHEN Cabin IS NULL THEN 0 ELSE 1 END AS has_cabin,
    CAST(SibSp + Parch + 1 AS INTEGER) AS family_size,
    CASE WHEN Age < 18 THEN 'child' WHEN Sex = 'female' THEN 'female_adult'
         ELSE 'male_adult' END AS person,
    CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS female,
    CASE WHEN Sex = 'male' THEN 1 ELSE 0 END AS male,
    CASE WHEN isnan(Fare) THEN NULL ELSE Fare END AS fare_clean,
    CASE WHEN isnan(Age) THEN NULL ELSE Age END AS age_clean
  FROM stack
), groupf AS (
  SELECT *,
    CASE title_after_comma
      WHEN 'Capt' THEN 'Officer' WHEN 'Col' THEN 'Officer' WHEN 'Major' THEN 'Officer'
      WHEN 'Dr' THEN 'Officer' WHEN 'Rev' THEN 'Officer'
      WHEN 'Don' THEN 'Royal' WHEN 'Sir' THEN 'Royal' WHEN 'the Countess' THEN 'Royal'
      WHEN 'Dona' THEN 'Royal' WHEN 'Lady' THEN 'Royal'
      WHEN 'Mme' THEN 'Mrs' WHEN 'Ms' THEN 'Mrs' WHEN 'Mrs' THEN 'Mrs'
      WHEN 'Mlle' THEN 'Miss' WHEN 'Miss' THEN 'Miss'
      WHEN 'Mr' THEN 'Mr'
      WHEN 'Master' THEN 'Master' WHEN 'Jounkheer' THEN 'Master'
    END AS title_group,
    CASE title_word
      WHEN 'Mr' THEN 1 WHEN 'Miss' THEN 2 WHEN 'Mlle' THEN 2 WHEN 'Ms' THEN 2
      WHEN 'Mrs' THEN 3 WHEN 'Mme' THEN 3 WHEN 'Master' THEN 4 WHEN 'Dr' THEN 5 WHEN 'Rev' THEN 6
      WHEN 'Major' THEN 7 WHEN 'Col' THEN 7 WHEN 'Capt' THEN 7
      WHEN 'Don' THEN 9 WHEN 'Dona' THEN 9 WHEN 'Sir' THEN 9
      WHEN 'Lady' THEN 10 WHEN 'Countess' THEN 10 WHEN 'Jonkheer' THEN 10
    END AS title_code,
    CASE WHEN family_size <= 1 THEN 'Single' WHEN family_size <= 4 THEN 'Small_Family'
         ELSE 'Large_Family' END AS family_category,
    CASE WHEN family_size > 0 AND family_size <= 1 THEN 0 WHEN family_size > 1 AND family_size <= 4 THEN 1
         WHEN family_size > 4 AND family_size <= 20 THEN 2 END AS family_size_bin
  FROM rowf
), fare AS (
  SELECT g.*, coalesce(g.fare_clean, cm.class_fare) AS fare_filled, tm.ticket_members,
         coalesce(g.fare_clean, cm.class_fare) / tm.ticket_members AS fare_per_head
  FROM groupf g
  JOIN (SELECT Pclass, avg(fare_clean) AS class_fare FROM groupf GROUP BY Pclass) cm USING (Pclass)
  JOIN (SELECT Ticket, count(*) AS ticket_members FROM groupf GROUP BY Ticket) tm USING (Ticket)
)"""
