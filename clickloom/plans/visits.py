"""Jobs about visits: sessions, pages, searches, the way to a purchase, products and attacks on accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.text import normalized_type
from clickloom.functions.time import utc_date
from clickloom.operators.graph import linked_groups
from clickloom.operators.neighbors import with_neighbors
from clickloom.operators.scan import Agg, running
from clickloom.operators.sessions import GAP_MS, top_partners, with_session
from clickloom.plans.orders import order_pay_matches
from clickloom.session import checkpointed, stored
from clickloom.sinks.writers import output_folder
from clickloom.sources.tables import one_per_seq, read_clicks, read_clicks_with_copies, read_table

# DuckDB: clicks, and the session of each.
_CLICKS_CTE = """
WITH c AS (SELECT DISTINCT seq, "user", url, ts_ms FROM page_views
           WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS starts FROM c WINDOW w AS (PARTITION BY "user" ORDER BY ts_ms, seq)),
s AS (SELECT *, max(CASE WHEN starts THEN ts_ms END) OVER (PARTITION BY "user" ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS start_ms FROM g)
"""
_MATCHES_CTE = """, o AS (SELECT DISTINCT seq, order_id, user_id, ts_ms, lower(trim(event_type)) AS t FROM order_events
           WHERE order_id IS NOT NULL),
p AS (SELECT *, min(CASE WHEN t = 'pay' THEN {'ts': ts_ms, 'seq': seq} END) OVER (
        PARTITION BY order_id ORDER BY ts_ms, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt FROM o),
n AS (SELECT seq, user_id, ts_ms, coalesce(nxt.ts - ts_ms < 900000, false) AS paid FROM p WHERE t = 'create')
"""


def user_sessions(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Each visit of each user: its time, number of clicks, and first and last url."""
    place = F.struct("ts_ms", "seq")
    return with_session(read_clicks(spark, data_dir).drop("arrival_ts"), gap_ms).groupBy("user", "session_ms").agg(
        F.max("ts_ms").alias("end_ms"), F.count("*").alias("clicks"),
        F.min_by("url", place).alias("entry_url"), F.max_by("url", place).alias("exit_url"),
    ).withColumnRenamed("session_ms", "start_ms")


USER_SESSIONS_SQL = _CLICKS_CTE + """
SELECT "user", start_ms, max(ts_ms) AS end_ms, count(*) AS clicks,
       arg_min(url, {'t': ts_ms, 's': seq}) AS entry_url, arg_max(url, {'t': ts_ms, 's': seq}) AS exit_url
FROM s GROUP BY "user", start_ms"""


def product_of(url: Column | str) -> Column:
    """The number in a product page's url; null for other pages."""
    found = F.regexp_extract(url, r"^\./prod\?id=([0-9]+)(&|\z)", 1)
    return F.when(found != "", found)


def order_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``create_seq, user, ts_ms, paid``: every order creation, and whether a payment followed in time."""
    orders = read_table(spark, data_dir, "order_events").where(
        F.col("order_id").isNotNull() & (normalized_type("event_type") == "create"))
    created = one_per_seq(orders).select(F.col("seq").alias("create_seq"), F.col("user_id").alias("user"), "ts_ms")
    paid = order_pay_matches(spark, data_dir).select("create_seq", F.lit(True).alias("paid"))
    return created.join(paid, "create_seq", "left").fillna(False, ["paid"])


def product_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: views, viewers, and the orders (and timely paid ones) that its page was the last one before."""
    views = read_clicks(spark, data_dir).select("user", "ts_ms", "seq", product_of("url").alias("product")).where(
        "product IS NOT NULL")
    created = order_creations(spark, data_dir)
    # Views and creations in one order: a creation's product is the latest view so far.
    merged = views.withColumn("kind", F.lit(0)).unionByName(
        created.withColumnRenamed("create_seq", "seq").withColumn("kind", F.lit(1)), allowMissingColumns=True)
    last = F.when(F.col("kind") == 0, F.struct("ts_ms", "seq", "product"))
    credited = running(merged, ["user"], ["ts_ms", "kind", "seq"], [Agg("_last", "max", last)]).where(
        "kind = 1 AND _last IS NOT NULL").groupBy("_last.product").agg(
        F.count("*").alias("orders"), F.count_if("paid").alias("paid"))
    viewers = views.groupBy("product", "user").agg(F.count("*").alias("n")).groupBy("product").agg(
        F.sum("n").alias("views"), F.count("*").alias("viewers"))
    return viewers.join(credited, "product", "left").fillna(0).select("product", "views", "viewers", "orders", "paid")


PRODUCT_CONVERSION_REPORT_SQL = _CLICKS_CTE + _MATCHES_CTE + r""", v AS (
  SELECT "user", ts_ms, seq, regexp_extract(url, '^\./prod\?id=([0-9]+)(&|$)', 1) AS product FROM c WHERE url NOT LIKE '%' || chr(10) || '%'),
w AS (SELECT * FROM v WHERE product != ''),
k AS (SELECT n.seq, n.paid, arg_max(w.product, {'t': w.ts_ms, 's': w.seq}) AS product
      FROM n JOIN w ON w."user" = n.user_id AND w.ts_ms <= n.ts_ms GROUP BY 1, 2),
q AS (SELECT product, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid FROM k GROUP BY 1)
SELECT product, count(*) AS views, count(DISTINCT "user") AS viewers, coalesce(any_value(q.orders), 0) AS orders,
       coalesce(any_value(q.paid), 0) AS paid FROM w LEFT JOIN q USING (product) GROUP BY product"""


def account_takeover_alerts(spark: SparkSession, data_dir: str, least_fails: int = 3) -> DataFrame:
    """Write an alert for each successful sign-in after ``least_fails`` failures or more; return the alerts.

    Failures and the success that ends them form a run, numbered by the
    successes before; ``new_address`` says that the user has never signed in from there.
    """
    kind = normalized_type("event_type")
    events = one_per_seq(read_table(spark, data_dir, "login_events").where(kind.isin("success", "fail")))
    events = events.select("seq", "user_id", "ip_address", "ts_ms", (kind == "success").alias("success"))
    done = F.when(F.col("success"), 1).otherwise(0).cast("bigint")
    runs = running(events, ["user_id"], ["ts_ms", "seq"], [Agg("run", "sum", done)], exclusive=True).fillna(0, ["run"])
    ends = runs.groupBy("user_id", "run").agg(
        F.max(F.when(F.col("success"), F.struct("ts_ms", "seq", "ip_address"))).alias("end"),
        F.count_if(~F.col("success")).alias("fails"),
        F.min(F.when(~F.col("success"), F.col("ts_ms"))).alias("first_fail_ts_ms"),
    ).where(F.col("end").isNotNull() & (F.col("fails") >= least_fails))
    known = events.where("success AND ip_address IS NOT NULL").groupBy("user_id", "ip_address").agg(
        F.min(F.struct("ts_ms", "seq")).alias("first"))
    alerts = ends.select("end.seq", "user_id", "end.ip_address", "end.ts_ms", "fails", "first_fail_ts_ms").join(
        known, ["user_id", "ip_address"], "left").select(
        "seq", "user_id", "ip_address", "ts_ms", "fails", "first_fail_ts_ms", (F.col("first.seq") == F.col("seq")).alias("new_address"))
    path = output_folder(alerts, "account_takeover_alerts")
    alerts.write.parquet(path)
    return spark.read.schema(alerts.schema).parquet(path)


ACCOUNT_TAKEOVER_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, ip_address, ts_ms, lower(trim(event_type)) AS t FROM login_events
           WHERE lower(trim(event_type)) IN ('success', 'fail')),
r AS (SELECT *, count(*) FILTER (WHERE t = 'success') OVER (PARTITION BY user_id ORDER BY ts_ms, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run FROM e),
f AS (SELECT user_id, run, count(*) AS fails, min(ts_ms) AS first_fail_ts_ms FROM r WHERE t = 'fail' GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT r.seq, r.user_id, r.ip_address, r.ts_ms, f.fails, f.first_fail_ts_ms,
       CASE WHEN r.ip_address IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM e WHERE e.t = 'success' AND e.user_id = r.user_id AND e.ip_address = r.ip_address
           AND (e.ts_ms, e.seq) < (r.ts_ms, r.seq)) END AS new_address
FROM r JOIN f USING (user_id, run) WHERE r.t = 'success'
"""


def also_viewed_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per product, the ``n`` others that most visits of signed-in users view too."""
    clicks = one_per_seq(read_clicks_with_copies(spark, data_dir).where("user != 'anonymous'").select(
        "user", "ts_ms", "seq", product_of("url").alias("product")))
    views = with_session(clicks).where("product IS NOT NULL")
    best = top_partners(views, ["user", "session_ms"], "product", n)
    return best.select("product", "rank_no", F.col("other").alias("other_product"), F.col("shared").alias("sessions"))


ALSO_VIEWED_PRODUCTS_SQL = _CLICKS_CTE + r""", v AS (
  SELECT DISTINCT "user", start_ms, regexp_extract(url, '^\./prod\?id=([0-9]+)(&|$)', 1) AS product
  FROM s WHERE "user" != 'anonymous' AND url NOT LIKE '%' || chr(10) || '%'),
p AS (SELECT a.product, b.product AS other_product, count(*) AS sessions FROM v a JOIN v b USING ("user", start_ms)
      WHERE a.product != '' AND b.product != '' AND a.product != b.product GROUP BY 1, 2)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY sessions DESC, other_product) AS INT) AS rank_no, other_product, sessions
FROM p QUALIFY rank_no <= 3"""


def daily_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the visits that went on from a product page to the cart, an order, and a payment in time.

    Visits of a user lie further apart than an order may follow one, so an
    order belongs to the user's last visit before it or to none.
    """
    page = F.when(F.col("url").startswith("./prod"), "product").when(F.col("url").startswith("./cart"), "cart")
    clicks = one_per_seq(read_clicks_with_copies(spark, data_dir).select("user", "ts_ms", "seq", page.alias("page")))
    visit, place = ["user", "session_ms"], F.struct("ts_ms", "seq")
    clicks = stored(with_session(clicks), "visit-clicks")
    shown = clicks.groupBy(*visit).agg(
        F.max("ts_ms").alias("end_ms"), F.min(F.when(F.col("page") == "product", place)).alias("_shown"))
    carts = clicks.where("page = 'cart'").join(shown.where("_shown IS NOT NULL"), visit).where(
        place > F.col("_shown")).groupBy(*visit).agg(F.min("ts_ms").alias("cart_ms"))
    visits = stored(shown.join(carts, visit, "left").select(
        *visit, "end_ms", F.col("_shown").isNotNull().alias("product"), "cart_ms"), "visits")
    created = order_creations(spark, data_dir).select("user", "ts_ms", "paid", F.lit(1).alias("kind"))
    merged = visits.where("cart_ms IS NOT NULL").select(
        "user", F.col("session_ms").alias("ts_ms"), F.lit(0).alias("kind"), "session_ms", "cart_ms", "end_ms"
    ).unionByName(created, allowMissingColumns=True)
    last = F.when(F.col("kind") == 0, F.struct("session_ms", "cart_ms", "end_ms"))
    bought = running(merged, ["user"], ["ts_ms", "kind"], [Agg("_visit", "max", last)]).where(
        (F.col("kind") == 1) & F.col("ts_ms").between(F.col("_visit.cart_ms"), F.col("_visit.end_ms") + GAP_MS)
    ).groupBy("user", "_visit.session_ms").agg(F.max("paid").alias("paid"))
    return visits.join(bought, ["user", "session_ms"], "left").groupBy(utc_date("session_ms").alias("day")).agg(
        F.count("*").alias("sessions"), F.count_if("product").alias("product_sessions"),
        F.count("cart_ms").alias("cart_sessions"), F.count("paid").alias("order_sessions"),
        F.count_if("paid").alias("paid_sessions"))


DAILY_PURCHASE_FUNNEL_SQL = _CLICKS_CTE + _MATCHES_CTE + """, v AS (
  SELECT "user", start_ms, max(ts_ms) AS end_ms, min(CASE WHEN url LIKE './prod%' THEN {'t': ts_ms, 's': seq} END) AS shown
  FROM s GROUP BY 1, 2),
k AS (SELECT v."user", v.start_ms, min(s.ts_ms) AS cart_ms FROM v JOIN s USING ("user", start_ms)
      WHERE s.url LIKE './cart%' AND {'t': s.ts_ms, 's': s.seq} > v.shown GROUP BY 1, 2),
b AS (SELECT k."user", k.start_ms, bool_or(n.paid) AS paid FROM k JOIN v USING ("user", start_ms)
      JOIN n ON n.user_id = k."user" AND n.ts_ms >= k.cart_ms AND n.ts_ms <= v.end_ms + 1800000 GROUP BY 1, 2)
SELECT CAST(make_timestamp(v.start_ms * 1000) AS DATE) AS day, count(*) AS sessions, count(v.shown) AS product_sessions,
       count(k.cart_ms) AS cart_sessions, count(b.paid) AS order_sessions, count(*) FILTER (WHERE b.paid) AS paid_sessions
FROM v LEFT JOIN k USING ("user", start_ms) LEFT JOIN b USING ("user", start_ms) GROUP BY 1"""


def with_next_click(clicks: DataFrame, payload: list[str], gap_ms: int = GAP_MS) -> DataFrame:
    """``clicks`` plus ``next1``: ``ts_ms`` and ``payload`` of the user's next click, null if it comes after ``gap_ms``."""
    after = with_neighbors(clicks, ["user"], ["ts_ms", "seq"], [1], ["ts_ms", *payload])
    return after.withColumn("next1", F.when(F.col("next1.ts_ms") - F.col("ts_ms") <= gap_ms, F.col("next1")))


def page_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of signed-in users from page to page within a visit (to null: the visit ends), and the time before them."""
    page = F.regexp_replace(F.lower(F.substring_index("url", "?", 1)), r"/+\z", "")
    clicks = read_clicks(spark, data_dir).where("user != 'anonymous'").select("user", "ts_ms", "seq", page.alias("page"))
    # The median counts equal times, of which a visit's longest pause allows a bounded number.
    moves = with_next_click(clicks, ["page"]).groupBy(F.col("page").alias("from_page"), F.col("next1.page").alias("to_page")).agg(
        F.count("*").alias("moves"), F.median(F.col("next1.ts_ms") - F.col("ts_ms")).alias("median_ms"))
    every = moves.groupBy("from_page").agg(F.sum("moves").alias("_all"))
    return moves.join(every, "from_page").select(
        "from_page", "to_page", "moves", (F.col("moves") / F.col("_all")).alias("share"), "median_ms")


PAGE_FLOW_REPORT_SQL = _CLICKS_CTE + """, p AS (
  SELECT "user", ts_ms, seq, rtrim(lower(split_part(url, '?', 1)), '/') AS page FROM c WHERE "user" != 'anonymous'),
n AS (SELECT page, ts_ms, lead({'p': page, 't': ts_ms}) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS nxt FROM p),
v AS (SELECT page AS from_page, CASE WHEN nxt.t - ts_ms <= 1800000 THEN nxt.p END AS to_page,
             CASE WHEN nxt.t - ts_ms <= 1800000 THEN nxt.t - ts_ms END AS ms FROM n)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share, median(ms) AS median_ms
FROM v GROUP BY 1, 2"""


def search_term(url: Column | str) -> Column:
    """The decoded term of a search page's url, trimmed and in lower case; null for other pages.

    A term that is not well-formed percent-encoded UTF-8 stays as written.
    """
    url = F.col(url) if isinstance(url, str) else url
    coded = F.substring_index(F.substr(url, F.lit(len("./search?q=") + 1)), "&", 1)
    decoded = F.try_url_decode(coded)
    # Decoding puts U+FFFD for bytes that are not UTF-8; a term may also hold that character itself.
    replaced = F.regexp_count(decoded, F.lit("\uFFFD")) > F.regexp_count(coded, F.lit("(?i)\uFFFD|%EF%BF%BD"))
    readable = decoded.isNotNull() & ~replaced & ~coded.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(url.startswith("./search?q="), F.lower(F.trim(F.when(readable, decoded).otherwise(coded))))


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term of signed-in users: searches, searchers, and how many led to a product page or another term."""
    clicks = read_clicks(spark, data_dir).where("user != 'anonymous'").select(
        "user", "ts_ms", "seq", search_term("url").alias("term"), F.col("url").startswith("./prod").alias("product"))
    searches = with_next_click(clicks, ["term", "product"]).where("term IS NOT NULL")
    by_user = searches.groupBy("term", "user").agg(
        F.count("*").alias("searches"), F.count_if("next1.product").alias("found"),
        F.count_if(F.col("next1.term") != F.col("term")).alias("refined"))
    return by_user.groupBy("term").agg(
        F.sum("searches").alias("searches"), F.count("*").alias("searchers"),
        F.sum("found").alias("found"), F.sum("refined").alias("refined"))


def attack_campaigns(spark: SparkSession, data_dir: str, least_fails: int = 3) -> DataFrame:
    """Sign-in attacks grouped by shared accounts and addresses, directly or through others.

    An attack is a run of ``least_fails`` failures or more on one account from
    one address, without a success between; a success after it is a breach.
    """
    kind = normalized_type("event_type")
    events = one_per_seq(read_table(spark, data_dir, "login_events").where(
        F.col("ip_address").isNotNull() & kind.isin("success", "fail")))
    # Read twice below: to find the busiest pair, and for the runs.
    events = stored(events.select("seq", "user_id", "ip_address", "ts_ms", (kind == "success").alias("success")), "sign-ins")
    pair = ["user_id", "ip_address"]
    done = F.when(F.col("success"), 1).otherwise(0).cast("bigint")
    runs = running(events, pair, ["ts_ms", "seq"], [Agg("run", "sum", done)], exclusive=True).fillna(0, ["run"])
    failed_at = F.when(~F.col("success"), F.col("ts_ms"))
    attacks = checkpointed(runs.groupBy(*pair, "run").agg(
        F.count(failed_at).alias("fails"), F.min(failed_at).alias("first_ms"), F.max(failed_at).alias("last_ms"),
        F.max("success").alias("breached")).where(F.col("fails") >= least_fails))
    # Accounts and addresses may look alike.
    account, address = F.concat(F.lit("account "), "user_id"), F.concat(F.lit("address "), "ip_address")
    groups = linked_groups(attacks.select(account.alias("a"), address.alias("b")), "a", "b")
    return attacks.withColumn("node", account).join(groups, "node").groupBy("root").agg(
        F.min("user_id").alias("campaign"), F.count_distinct("user_id").alias("accounts"),
        F.count_distinct("ip_address").alias("addresses"), F.count("*").alias("attacks"), F.sum("fails").alias("fails"),
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
        F.count_distinct(F.when(F.col("breached"), F.col("user_id"))).alias("breached")).drop("root")


ATTACK_CAMPAIGNS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT seq, user_id, ip_address, ts_ms, lower(trim(event_type)) AS t FROM login_events
           WHERE ip_address IS NOT NULL AND lower(trim(event_type)) IN ('success', 'fail')),
r AS (SELECT *, count(*) FILTER (WHERE t = 'success') OVER (PARTITION BY user_id, ip_address ORDER BY ts_ms, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run FROM e),
k AS (SELECT user_id, ip_address, run, count(*) FILTER (WHERE t = 'fail') AS fails, bool_or(t = 'success') AS breached,
        min(ts_ms) FILTER (WHERE t = 'fail') AS first_ms, max(ts_ms) FILTER (WHERE t = 'fail') AS last_ms
      FROM r GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE t = 'fail') >= 3),
l AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM k a JOIN k b USING (ip_address)),
g AS (SELECT DISTINCT a, a AS b FROM l UNION SELECT g.a, l.b FROM g JOIN l ON g.b = l.a),
c AS (SELECT a AS user_id, min(b) AS campaign FROM g GROUP BY 1)
SELECT campaign, count(DISTINCT user_id) AS accounts, count(DISTINCT ip_address) AS addresses, count(*) AS attacks,
       CAST(sum(fails) AS BIGINT) AS fails, min(first_ms) AS first_ms, max(last_ms) AS last_ms,
       count(DISTINCT user_id) FILTER (WHERE breached) AS breached
FROM k JOIN c USING (user_id) GROUP BY campaign"""
