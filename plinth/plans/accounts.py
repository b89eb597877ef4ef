"""Account queries over the ``people`` and ``logins`` tables of a folder.

Each query takes ``(spark, folder)`` and returns a DataFrame; tables are
bound to the Person and Login records before use, so a table that lost or
retyped a column fails fast with the column's name.  The ``*_SQL`` constants
state the same results in plain SQL over views named after the tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators import accounts as ops
from plinth.operators.components import connected_components
from plinth.operators.records import LOGIN, PERSON, conform
from plinth.operators.skew import join_spread
from plinth.session import read_table


def people(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "people"), PERSON)


def logins(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "logins"), LOGIN)


# -- shared IPs and the flagship report ---------------------------------------

def multi_account_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Every login, with its user name, from an IP used by more than one person; by ip."""
    return ops.multi_account_logins(people(spark, folder), logins(spark, folder))


MULTI_ACCOUNT_LOGINS_SQL = """
WITH pairs AS (SELECT DISTINCT ip, person_id FROM logins),
shared AS (SELECT ip FROM pairs GROUP BY ip HAVING count(*) > 1)
SELECT l.ip, p.user_name
FROM logins l JOIN people p ON l.person_id = p.id
WHERE l.ip IN (SELECT ip FROM shared WHERE ip IS NOT NULL)
ORDER BY l.ip
"""


def login_users(spark: SparkSession, folder: str) -> DataFrame:
    """(ip, user_name) for every login whose person is known."""
    return ops.login_users(people(spark, folder), logins(spark, folder))


LOGIN_USERS_SQL = """
SELECT l.ip, p.user_name FROM logins l JOIN people p ON l.person_id = p.id
"""


def distinct_ip_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (ip, person_id) pair in the logins, NULLs kept as values: the basis of every shared-IP figure."""
    return ops.distinct_ip_persons(logins(spark, folder))


DISTINCT_IP_PERSONS_SQL = "SELECT DISTINCT ip, person_id FROM logins"


def shared_ips(spark: SparkSession, folder: str) -> DataFrame:
    """IPs used by more than one person (a NULL person counts as one), with that count; unknown persons count too."""
    return ops.shared_ips(logins(spark, folder))


SHARED_IPS_SQL = """
SELECT ip, count(*) AS persons
FROM (SELECT DISTINCT ip, person_id FROM logins) GROUP BY ip HAVING count(*) > 1
"""


# -- record binding and simple views of people --------------------------------

def conform_people(spark: SparkSession, folder: str) -> DataFrame:
    """The people table bound to the Person record; fails naming any missing or lossy column."""
    return people(spark, folder)


CONFORM_PEOPLE_SQL = """
SELECT id, user_name, first_name, last_name, password, email, gender, city, street,
       street_number, first_ip FROM people
"""


def conform_logins(spark: SparkSession, folder: str) -> DataFrame:
    """The logins table bound to the Login record; fails naming any missing or lossy column."""
    return logins(spark, folder)


CONFORM_LOGINS_SQL = "SELECT person_id, ip, timestamp FROM logins"


def people_with_street_number(spark: SparkSession, folder: str) -> DataFrame:
    """People whose optional street number is present, all columns unchanged."""
    return ops.people_with_street_number(people(spark, folder))


PEOPLE_WITH_STREET_NUMBER_SQL = CONFORM_PEOPLE_SQL + " WHERE street_number IS NOT NULL"


def count_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact gender value among people with a street number."""
    return ops.count_by(ops.people_with_street_number(people(spark, folder)), "gender")


COUNT_BY_GENDER_SQL = """
SELECT gender, count(*) AS people FROM people WHERE street_number IS NOT NULL GROUP BY gender
"""


def count_by_city_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact (city, gender) pair among people with a street number."""
    return ops.count_by(ops.people_with_street_number(people(spark, folder)), "city", "gender")


COUNT_BY_CITY_GENDER_SQL = """
SELECT city, gender, count(*) AS people FROM people WHERE street_number IS NOT NULL
GROUP BY city, gender
"""


def people_sorted_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """People with a street number, globally sorted by last then first name (code point order, NULLs first)."""
    return ops.sorted_by_name(ops.people_with_street_number(people(spark, folder)))


PEOPLE_SORTED_BY_NAME_SQL = """
SELECT last_name, first_name, gender FROM people WHERE street_number IS NOT NULL
ORDER BY last_name NULLS FIRST, first_name NULLS FIRST
"""


def people_matching_pattern(spark: SparkSession, folder: str, pattern: str = "%@corp.example") -> DataFrame:
    """People whose email matches a case-sensitive SQL LIKE pattern."""
    return ops.matching_pattern(people(spark, folder), "email", pattern)


PEOPLE_MATCHING_PATTERN_SQL = CONFORM_PEOPLE_SQL + " WHERE email LIKE '%@corp.example'"


def people_address_line(spark: SparkSession, folder: str) -> DataFrame:
    """One printable address per person: street, house number and city joined by ', ', missing parts left out."""
    return ops.address_line(people(spark, folder))


PEOPLE_ADDRESS_LINE_SQL = """
SELECT id, concat_ws(', ', street, CAST(street_number AS VARCHAR), city) AS address FROM people
"""


# -- per-person and per-day summaries ------------------------------------------

def logins_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Per person id: logins, distinct IPs, first and last login time."""
    return ops.logins_per_person(logins(spark, folder))


LOGINS_PER_PERSON_SQL = """
SELECT person_id, count(*) AS logins, count(DISTINCT ip) AS ips,
       min(timestamp) AS first_login, max(timestamp) AS last_login
FROM logins WHERE person_id IS NOT NULL GROUP BY person_id
"""


def orphan_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Quality check: logins whose person is NULL or absent from the people table."""
    return ops.orphan_logins(people(spark, folder), logins(spark, folder))


ORPHAN_LOGINS_SQL = """
SELECT person_id, ip, timestamp FROM logins l
WHERE person_id IS NULL OR NOT EXISTS (SELECT 1 FROM people p WHERE p.id = l.person_id)
"""


def people_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Quality check: ids on several rows, with row copies and distinct versions."""
    return ops.people_duplicates(people(spark, folder))


PEOPLE_DUPLICATES_SQL = """
WITH v AS (
  SELECT id, count(*) AS n FROM people
  GROUP BY id, user_name, first_name, last_name, password, email, gender, city, street,
           street_number, first_ip)
SELECT id, sum(n)::BIGINT AS copies, count(*) AS versions FROM v GROUP BY id HAVING sum(n) > 1
"""


def shared_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords held by more than one person id, a sign of one owner behind several accounts."""
    return ops.shared_passwords(people(spark, folder))


SHARED_PASSWORDS_SQL = """
SELECT password, count(DISTINCT id) AS persons FROM people WHERE password IS NOT NULL
GROUP BY password HAVING count(DISTINCT id) > 1
"""


def top_ips_by_persons(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred IPs with most distinct persons, ranked without gaps."""
    return ops.top_ips_by_persons(logins(spark, folder), 100)


TOP_IPS_BY_PERSONS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT person_id) DESC, ip) AS INTEGER) AS rank,
         ip, count(DISTINCT person_id) AS persons, count(*) AS logins
  FROM logins WHERE ip IS NOT NULL AND person_id IS NOT NULL GROUP BY ip)
WHERE rank <= 100
"""


def login_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Logins, distinct persons and distinct IPs per UTC day."""
    return ops.login_daily_counts(logins(spark, folder))


LOGIN_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS logins,
       count(DISTINCT person_id) AS persons, count(DISTINCT ip) AS ips
FROM logins WHERE timestamp IS NOT NULL GROUP BY 1
"""


def login_ip_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Logins made from another IP than the same person's previous login, a takeover signal."""
    return ops.ip_switches(logins(spark, folder))


LOGIN_IP_SWITCHES_SQL = """
WITH d AS (SELECT DISTINCT person_id, timestamp, ip FROM logins
           WHERE person_id IS NOT NULL AND ip IS NOT NULL AND timestamp IS NOT NULL),
o AS (SELECT *, lag(ip) OVER (PARTITION BY person_id ORDER BY timestamp, ip) AS previous_ip FROM d)
SELECT person_id, timestamp, ip, previous_ip FROM o
WHERE previous_ip IS NOT NULL AND previous_ip <> ip
"""


def login_ip_switch_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Persons ranked by the share of their logins that switch IP, for account-takeover review."""
    return ops.ip_switch_rates(logins(spark, folder))


LOGIN_IP_SWITCH_RATES_SQL = """
WITH d AS (SELECT DISTINCT person_id, timestamp, ip FROM logins
           WHERE person_id IS NOT NULL AND ip IS NOT NULL AND timestamp IS NOT NULL),
o AS (SELECT *, lag(ip) OVER (PARTITION BY person_id ORDER BY timestamp, ip) AS previous_ip FROM d),
p AS (SELECT person_id, count(*) AS logins, count(*) FILTER (WHERE previous_ip <> ip) AS switches FROM o GROUP BY person_id)
SELECT rank() OVER (ORDER BY switches / logins DESC) AS rank, person_id, logins, switches, switches / logins AS rate FROM p
"""


# -- multi-account detection ---------------------------------------------------

def shared_ip_account_pairs(spark: SparkSession, folder: str, max_persons: int = 50) -> DataFrame:
    """Pairs of persons sharing IPs (carrier IPs left out), with shared IPs and their logins there."""
    return ops.shared_ip_account_pairs(logins(spark, folder), max_persons)


SHARED_IP_ACCOUNT_PAIRS_SQL = """
WITH k AS (SELECT ip, person_id, count(*) AS n FROM logins
           WHERE ip IS NOT NULL AND person_id IS NOT NULL GROUP BY ip, person_id),
s AS (SELECT * FROM k WHERE ip IN (SELECT ip FROM k GROUP BY ip HAVING count(*) <= 50))
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_ips,
       sum(a.n + b.n)::BIGINT AS logins
FROM s a JOIN s b ON a.ip = b.ip AND a.person_id < b.person_id
GROUP BY 1, 2
"""


def multi_account_evidence(spark: SparkSession, folder: str, max_persons: int = 50) -> DataFrame:
    """Signs that two accounts have one owner: shared login IPs, same password, same sign-up address."""
    return ops.account_evidence(people(spark, folder), logins(spark, folder), max_persons)


MULTI_ACCOUNT_EVIDENCE_SQL = f"""
WITH pairs AS ({SHARED_IP_ACCOUNT_PAIRS_SQL}),
e AS (SELECT person_a, person_b, shared_ips,
        EXISTS (SELECT 1 FROM people a JOIN people b ON a.password = b.password
                WHERE a.id = person_a AND b.id = person_b) AS same_password,
        EXISTS (SELECT 1 FROM people a JOIN people b ON a.first_ip = b.first_ip
                WHERE a.id = person_a AND b.id = person_b) AS same_first_ip
      FROM pairs)
SELECT *, 1 + same_password::INTEGER + same_first_ip::INTEGER AS signs FROM e
"""


def multi_account_clusters(spark: SparkSession, folder: str, max_persons: int = 50) -> DataFrame:
    """Persons clustered transitively through shared IPs (carrier IPs left out)."""
    vertices, edges = ops.person_links(logins(spark, folder), max_persons)
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return join_spread(labels, sizes, ["component"], spread_by=F.col("id")).select(
        F.col("id").alias("person_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def account_switches(spark: SparkSession, folder: str, max_minutes: int = 60, max_persons: int = 50) -> DataFrame:
    """Pairs of accounts used one right after the other from the same address: one owner switching between them."""
    return ops.account_switches(logins(spark, folder), max_minutes, max_persons)


ACCOUNT_SWITCHES_SQL = """
WITH k AS (SELECT DISTINCT ip, person_id, timestamp FROM logins
           WHERE person_id IS NOT NULL AND timestamp IS NOT NULL
             AND ip IN (SELECT ip FROM logins GROUP BY ip HAVING count(DISTINCT person_id) <= 50)),
o AS (SELECT *, lag(person_id) OVER w AS before, lag(timestamp) OVER w AS left_at FROM k
      WINDOW w AS (PARTITION BY ip ORDER BY timestamp, person_id))
SELECT least(person_id, before) AS person_a, greatest(person_id, before) AS person_b, count(*) AS switches,
       count(DISTINCT ip) AS ips, min(timestamp) AS first_switch, max(timestamp) AS last_switch
FROM o WHERE before <> person_id AND timestamp <= left_at + INTERVAL 60 MINUTE GROUP BY 1, 2
"""


# -- estimates -------------------------------------------------------------------

def approx_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct IPs by a HyperLogLog sketch of 65,536 registers (standard error below 0.5%)."""
    sketch = F.hll_sketch_agg("ip", F.lit(16))
    return logins(spark, folder).agg(F.hll_sketch_estimate(sketch).cast("double").alias("ips"))


APPROX_DISTINCT_IPS_SQL = "SELECT CAST(count(DISTINCT ip) AS DOUBLE) AS ips FROM logins"


def approx_persons_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct persons per IP.

    Most IPs see one or two persons, where a per-group sketch would carry
    kilobytes of registers for a handful of values; a two-level distinct
    count moves less data and is exact, which is within any tolerance.
    """
    lg = logins(spark, folder).where(F.col("ip").isNotNull())
    return lg.groupBy("ip").agg(F.countDistinct("person_id").cast("double").alias("persons"))


APPROX_PERSONS_PER_IP_SQL = """
SELECT ip, CAST(count(DISTINCT person_id) AS DOUBLE) AS persons FROM logins
WHERE ip IS NOT NULL GROUP BY ip
"""


def approx_top_ips(spark: SparkSession, folder: str) -> DataFrame:
    """IPs holding at least 1% of logins, by a one-pass summary of 20,000 counters.

    An IP is reported from 0.75% on, halfway between those that must be and
    those that must not be; at most 133 can hold that much.
    """
    lg = logins(spark, folder).where(F.col("ip").isNotNull())
    top = lg.agg(F.expr("approx_top_k(ip, 134, 20000)").alias("top"), F.count(F.lit(1)).alias("n"))
    return top.select("n", F.explode("top").alias("t")).where("t.count >= 0.0075 * n").select(
        F.col("t.item").alias("ip"), F.col("t.count").alias("logins")
    )
