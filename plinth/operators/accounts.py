"""Account analytics over people and login tables.

All functions take DataFrames already bound to the Person and Login records
(see :mod:`plinth.operators.records`) and return DataFrames; nothing is
collected.  Aggregations are written so that Spark can combine partially
before the shuffle, which keeps a hot key (a carrier IP holding a large share
of all logins) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.operators.ordering import previous_in_key, running_sum
from plinth.operators.skew import join_spread
from plinth.session import ensure_checkpoint_dir


def distinct_ip_persons(logins: DataFrame) -> DataFrame:
    """Each distinct (ip, person_id) pair, NULLs forming their own values."""
    return logins.select("ip", "person_id").distinct()


def shared_ips(logins: DataFrame) -> DataFrame:
    """IPs with more than one distinct person_id; a NULL person counts as one.

    ``countDistinct`` would skip the NULL person, so the group size of the
    distinct pairs is taken instead.
    """
    return (
        distinct_ip_persons(logins)
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("persons"))
        .where(F.col("persons") > 1)
    )


def login_users(people: DataFrame, logins: DataFrame) -> DataFrame:
    """(ip, user_name) for each login whose person_id matches a people row."""
    p = people.select(F.col("id").alias("person_id"), "user_name")
    return logins.select("person_id", "ip").join(p, "person_id", "inner").select("ip", "user_name")


def multi_account_logins(people: DataFrame, logins: DataFrame) -> DataFrame:
    """Logins, with user names, from IPs that more than one person used; sorted by ip.

    Shared IPs come from all logins, unknown persons included.  The global
    sort uses a hidden tiebreaker so that the range partitioner can split a
    hot IP over several tasks; order within one IP carries no meaning.
    """
    shared = shared_ips(logins).where(F.col("ip").isNotNull()).select("ip")
    p = people.select(F.col("id").alias("person_id"), "user_name")
    used = logins.select("person_id", "ip", "timestamp")
    rows = (
        join_spread(used, shared, ["ip"], spread_by=F.xxhash64("person_id", "timestamp"), how="left_semi")
        .join(p, "person_id", "inner")
        .withColumn("_spread", F.xxhash64("person_id", "timestamp", "user_name"))
    )
    return rows.orderBy("ip", "_spread").select("ip", "user_name")


def people_with_street_number(people: DataFrame) -> DataFrame:
    return people.where(F.col("street_number").isNotNull())


def count_by(df: DataFrame, *keys: str, name: str = "people") -> DataFrame:
    """Row count per distinct key tuple, NULL keys included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sorted_by_name(people: DataFrame) -> DataFrame:
    """last_name, first_name, gender sorted ascending, NULLs first, by code point.

    A hidden tiebreaker lets the range partitioner split a very common name
    over several tasks; rows tied on both names have no required order.
    """
    rows = people.select(
        "last_name", "first_name", "gender", F.xxhash64(*people.columns).alias("_spread")
    )
    return rows.orderBy(
        F.col("last_name").asc_nulls_first(), F.col("first_name").asc_nulls_first(), "_spread"
    ).select("last_name", "first_name", "gender")


def matching_pattern(people: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose whole ``column`` matches a pattern: % any text, _ any character, all else itself."""
    return people.where(F.col(column).like(pattern.replace("\\", "\\\\")))


def address_line(people: DataFrame) -> DataFrame:
    """One printable address per row: street, house number, city joined by ', '."""
    return people.select(
        "id",
        F.concat_ws(", ", "street", F.col("street_number").cast("string"), "city").alias("address"),
    )


def logins_per_person(logins: DataFrame) -> DataFrame:
    return (
        logins.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("logins"),
            F.countDistinct("ip").alias("ips"),
            F.min("timestamp").alias("first_login"),
            F.max("timestamp").alias("last_login"),
        )
    )


def orphan_logins(people: DataFrame, logins: DataFrame) -> DataFrame:
    """Logins whose person_id is NULL or matches no people.id."""
    ids = people.select(F.col("id").alias("person_id"))
    return logins.join(ids, "person_id", "left_anti").select("person_id", "ip", "timestamp")


def people_duplicates(people: DataFrame) -> DataFrame:
    """Ids on more than one row: copies (rows) and versions (distinct rows).

    Distinct rows are found first with a grouping over all columns (NULL
    equals NULL there), so no id's rows are ever gathered in one place.
    """
    cols = people.columns
    per_version = people.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("id")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def shared_passwords(people: DataFrame) -> DataFrame:
    return (
        people.where(F.col("password").isNotNull())
        .select("password", "id")
        .distinct()
        .groupBy("password")
        .agg(F.count(F.lit(1)).alias("persons"))
        .where(F.col("persons") > 1)
    )


def _known(logins: DataFrame) -> DataFrame:
    return logins.where(F.col("ip").isNotNull() & F.col("person_id").isNotNull())


def top_ips_by_persons(logins: DataFrame, k: int = 100) -> DataFrame:
    """The k IPs with most distinct persons, ties by ip; rank 1..k without gaps.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    small merge, so only k rows per partition travel.
    """
    per_ip = _known(logins).groupBy("ip").agg(
        F.countDistinct("person_id").alias("persons"), F.count(F.lit(1)).alias("logins")
    )
    top = per_ip.orderBy(F.col("persons").desc(), F.col("ip").asc()).limit(k)
    w = Window.orderBy(F.col("persons").desc(), F.col("ip").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ip", "persons", "logins")


def login_daily_counts(logins: DataFrame) -> DataFrame:
    """Per UTC day: logins, distinct persons, distinct ips.

    The day is computed from epoch microseconds, so it does not depend on the
    session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    return (
        logins.where(F.col("timestamp").isNotNull())
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("logins"),
            F.countDistinct("person_id").alias("persons"),
            F.countDistinct("ip").alias("ips"),
        )
    )


def with_previous_ip(logins: DataFrame) -> DataFrame:
    """Each distinct known login with the ip of the same person's previous login, NULL for the first.

    Exact repeats are removed first; each person's logins are ordered by
    timestamp, then ip.  The previous login is found per hour of each
    person's logins and stitched across hours
    (:func:`plinth.operators.ordering.previous_in_key`), so a person with a
    huge share of all logins is spread over many tasks.
    """
    clean = (
        logins.where(F.col("person_id").isNotNull() & F.col("ip").isNotNull() & F.col("timestamp").isNotNull())
        .select("person_id", "timestamp", "ip")
        .distinct()
    )
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    return previous_in_key(clean, "person_id", ["timestamp", "ip"], "ip", "previous_ip", hour)


def ip_switches(logins: DataFrame) -> DataFrame:
    """Logins whose ip differs from the same person's previous login."""
    return with_previous_ip(logins).where(F.col("previous_ip") != F.col("ip")).select(
        "person_id", "timestamp", "ip", "previous_ip"
    )


def ip_switch_rates(logins: DataFrame) -> DataFrame:
    """Per person: logins, those from another ip than the one before, their share, and its rank.

    Persons are ranked through the distinct rates: rates are numbered within
    narrow ranges and shifted by the persons in all higher ranges, so no task
    sorts all persons.
    """
    ensure_checkpoint_dir(logins.sparkSession)
    persons = (
        with_previous_ip(logins)
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("logins"), F.count_if(F.col("previous_ip") != F.col("ip")).alias("switches"))
        .withColumn("rate", F.col("switches") / F.col("logins"))
        .checkpoint()
    )
    # Ordered by the negative rate, the running sum counts the persons at this rate and at higher ones.
    rates = persons.groupBy((-F.col("rate")).alias("down")).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_sum(rates.withColumn("_all", F.lit(0)), ["_all"], "down", "n", "up_to", F.floor(F.col("down") * 10_000))
    ranks = ranked.select((-F.col("down")).alias("rate"), (F.col("up_to") - F.col("n") + 1).alias("rank"))
    return join_spread(persons, ranks, ["rate"], spread_by=F.col("person_id")).select(
        "rank", "person_id", "logins", "switches", "rate"
    )


def account_evidence(people: DataFrame, logins: DataFrame, max_persons: int = 50) -> DataFrame:
    """Pairs of persons sharing IPs, with whether they also share a password or a sign-up address.

    Every person's passwords and sign-up addresses are one list of distinct
    signs, so both questions are answered in one pass over the pairs.
    """
    signs = people.select("id", F.explode(F.create_map(F.lit("password"), "password", F.lit("first_ip"), "first_ip")).alias("sign", "held"))
    signs = signs.where("id IS NOT NULL AND held IS NOT NULL").distinct()
    pairs = shared_ip_account_pairs(logins, max_persons).select("person_a", "person_b", "shared_ips")
    of_a = join_spread(pairs, signs.withColumnRenamed("id", "person_a"), ["person_a"], spread_by=F.col("person_b"), how="left", parts=4)
    of_b = signs.withColumnRenamed("id", "person_b").withColumn("same", F.lit(True))
    both = join_spread(of_a, of_b, ["person_b", "sign", "held"], spread_by=F.col("person_a"), how="left", parts=4)
    same = lambda sign: F.coalesce(F.bool_or(F.col("same") & (F.col("sign") == sign)), F.lit(False))
    return (
        both.groupBy("person_a", "person_b", "shared_ips")
        .agg(same("password").alias("same_password"), same("first_ip").alias("same_first_ip"))
        .withColumn("signs", F.lit(1) + F.col("same_password").cast("int") + F.col("same_first_ip").cast("int"))
    )


def ip_person_counts(logins: DataFrame, max_persons: int) -> DataFrame:
    """(ip, person_id, n) for known logins on IPs with at most max_persons persons.

    n is the person's number of logins on the ip.  Carrier and proxy IPs,
    seen with more persons, are dropped; they would otherwise tie most
    accounts together.
    """
    pairs = _known(logins).groupBy("ip", "person_id").agg(F.count(F.lit(1)).alias("n"))
    small = (
        pairs.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("_persons"))
        .where(F.col("_persons") <= max_persons)
        .select("ip")
    )
    return join_spread(pairs, small, ["ip"], spread_by=F.col("person_id"), how="left_semi")


def _persons_per_ip(logins: DataFrame, max_persons: int) -> DataFrame:
    """(ip, persons) where persons lists (person_id, n) for IPs with at most max_persons persons.

    Collecting is safe because the IPs kept hold at most ``max_persons``
    entries each; busier IPs were dropped before the collect.
    """
    pc = ip_person_counts(logins, max_persons)
    return pc.groupBy("ip").agg(F.collect_list(F.struct("person_id", "n")).alias("persons"))


def shared_ip_account_pairs(logins: DataFrame, max_persons: int = 50) -> DataFrame:
    """Unordered pairs of persons sharing IPs: shared ip count and their logins there.

    Only IPs with at most ``max_persons`` persons take part, so each IP
    yields at most max_persons * (max_persons - 1) / 2 pairs, generated from
    its bounded person list in one pass rather than by a self-join.
    """
    per_ip = _persons_per_ip(logins, max_persons)
    pairs = F.filter(
        F.flatten(
            F.transform(
                "persons",
                lambda a: F.transform(
                    "persons",
                    lambda b: F.struct(
                        a["person_id"].alias("person_a"), b["person_id"].alias("person_b"), (a["n"] + b["n"]).alias("n")
                    ),
                ),
            )
        ),
        lambda p: p["person_a"] < p["person_b"],
    )
    return (
        per_ip.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.person_a").alias("person_a"), F.col("p.person_b").alias("person_b"))
        .agg(F.count(F.lit(1)).alias("shared_ips"), F.sum("p.n").alias("logins"))
    )


def person_links(logins: DataFrame, max_persons: int = 50) -> tuple[DataFrame, DataFrame]:
    """Vertices (every known person on a kept IP) and edges tying persons through shared IPs.

    Each remaining IP contributes a star from its smallest person to the
    others, which has the same connected components as all pairs on that IP
    without producing them.
    """
    per_ip = _persons_per_ip(logins, max_persons).select(F.col("persons.person_id").alias("ids"))
    edges = per_ip.select(F.explode("ids").alias("src"), F.array_min("ids").alias("dst")).where(
        F.col("src") != F.col("dst")
    )
    vertices = per_ip.select(F.explode("ids").alias("id")).distinct()
    return vertices, edges


def account_switches(logins: DataFrame, max_minutes: int = 60, max_persons: int = 50) -> DataFrame:
    """Pairs of persons who logged in one right after the other from one ip.

    A switch is a login by another person than the login before it on the same
    ip, at most ``max_minutes`` later.  Ips with more than ``max_persons``
    persons are left out; exact repeats of a login count once.  Each ip's logins are
    ordered by timestamp, then person, hour by hour, so a busy ip is spread over many tasks.
    """
    few = ip_person_counts(logins, max_persons).select("ip").distinct()
    known = _known(logins).where(F.col("timestamp").isNotNull()).select("ip", "person_id", "timestamp").distinct()
    kept = join_spread(known, few, ["ip"], spread_by=F.col("timestamp"), how="left_semi").withColumn(
        "login", F.struct("timestamp", "person_id")
    )
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    followed = previous_in_key(kept, "ip", ["timestamp", "person_id"], "login", "before", hour)
    waited = F.unix_micros("timestamp") - F.unix_micros("before.timestamp")
    switches = followed.where((F.col("before.person_id") != F.col("person_id")) & (waited <= max_minutes * 60_000_000))
    return switches.groupBy(
        F.least("person_id", "before.person_id").alias("person_a"), F.greatest("person_id", "before.person_id").alias("person_b")
    ).agg(
        F.count(F.lit(1)).alias("switches"),
        F.countDistinct("ip").alias("ips"),
        F.min("timestamp").alias("first_switch"),
        F.max("timestamp").alias("last_switch"),
    )
