"""DuckDB SQL stating what the warehouse queries return, over the raw tables.

Each statement reads the raw tables registered as views under their own
names (``usage_staged``, ``subscribers``, ...) and is an independent,
set-based restatement of one query, used to test the Spark code.  Shared
steps (the lookup, the batch outcome, the summary) are written once as CTE
text and composed.  The batch outcome walks the batches that share fact keys
in arrival order with a recursive CTE; all other batches are decided by
per-batch aggregates.
"""

from __future__ import annotations

# Distinct staged rows with their lookups and first failing reason.
LOOKUP = """
staged as (select distinct * from usage_staged),
city_keys as (select rtrim(code) as ck, min(city_name) as city_name from cities where code is not null group by 1),
lk as (
  select s.*, u.account_type, rtrim(u.city_code) as city_code, c.city_name, p.discount,
         sv.service_name, sv.category, sv.price,
         case when u.id is null then 'user'
              when sv.id is null then 'service'
              when c.ck is null then 'city'
              when p.account_type is null then 'plan' end as reason
  from staged s
  left join subscribers u on s.user_id = u.id
  left join services sv on s.service_id = sv.id
  left join city_keys c on rtrim(u.city_code) = c.ck
  left join plans p on u.account_type = p.account_type
)"""

# Batch outcome, facts and rejects of a load of every batch.
LOAD = LOOKUP + """,
f as (
  select *, cast(transaction_datetime as date) as transaction_date,
         strftime(transaction_datetime, '%H:%M:%S.%f') as transaction_time,
         cast(year(transaction_datetime) * 100 + month(transaction_datetime) as integer) as mo_key,
         round(cast(usage_amount as decimal(20,2)) * price * (100 - discount), 2) as amt
  from lk where reason is null
),
pb as (
  select batch_id, min(loaded_at) as loaded_at,
         count(*) filter (where reason is null) as n_facts,
         count(*) filter (where reason is not null) as n_rejects
  from lk group by 1
),
bad as (
  select batch_id from f where transaction_datetime is null or abs(amt) >= 100000000
  union
  select batch_id from f where transaction_datetime is not null
  group by batch_id, transaction_id, mo_key having count(*) > 1
),
fkeys as (
  select distinct transaction_id, mo_key, batch_id from f
  where transaction_datetime is not null and batch_id not in (select batch_id from bad)
),
shared as (
  select k.transaction_id, k.mo_key, k.batch_id from fkeys k
  join (select transaction_id, mo_key from fkeys group by 1, 2 having count(*) > 1) m
    using (transaction_id, mo_key)
),
ob as (
  select batch_id, row_number() over (order by loaded_at, batch_id) as rn
  from (select distinct s.batch_id, pb.loaded_at from shared s join pb using (batch_id))
),
walk(rn, done) as (
  select 0, []::bigint[]
  union all
  select w.rn + 1,
         case when exists (
                select 1 from shared a join shared b
                  on a.transaction_id = b.transaction_id and a.mo_key = b.mo_key
                where a.batch_id = o.batch_id and list_contains(w.done, b.batch_id))
              then w.done else list_append(w.done, o.batch_id) end
  from walk w join ob o on o.rn = w.rn + 1
),
chain_ok as (select unnest(done) as batch_id from walk where rn = (select max(rn) from ob)),
outcome as (
  select batch_id, loaded_at,
         case when batch_id not in (select batch_id from bad)
               and (batch_id not in (select batch_id from shared) or batch_id in (select batch_id from chain_ok))
              then 'Completed' else 'Failed' end as status,
         n_facts, n_rejects
  from pb
),
done_batches as (select batch_id from outcome where status = 'Completed'),
facts as (
  select transaction_id, batch_id, transaction_date, transaction_time, user_id, service_id,
         cast(amt as decimal(10,2)) as amount, currency, mo_key
  from f where batch_id in (select batch_id from done_batches)
),
rejects as (
  select *, cast(year(transaction_datetime) * 100 + month(transaction_datetime) as integer) as mo_key
  from lk where reason is not null and batch_id in (select batch_id from done_batches)
)"""


def summary_cte(name: str, facts: str, start: str, end: str, extra: str = "") -> str:
    """CTE ``name``: the daily summary of ``facts`` dated in [start, end]."""
    extra_sel = f", {extra}" if extra else ""
    extra_order = f", {extra} nulls last" if extra else ""
    return f""",
{name}_g as (
  select strftime(x.transaction_date, '%Y%m%d') as day_key,
         cast(year(x.transaction_date) * 100 + month(x.transaction_date) as integer) as mo_key,
         u.account_type, sv.service_name, sv.category as service_category,
         rtrim(u.city_code) as city_code{extra_sel.replace(extra, 'x.' + extra) if extra else ''},
         sum(x.amount) as s, count(*) as n
  from {facts} x
  join subscribers u on x.user_id = u.id
  join services sv on x.service_id = sv.id
  where x.transaction_date between DATE '{start}' and DATE '{end}'
  group by all
),
{name} as (
  select cast(cast(day_key as bigint) * 100000000 + row_number() over (
           partition by day_key order by account_type nulls last, service_name nulls last,
           service_category nulls last, city_code nulls last{extra_order}) as bigint) as report_id,
         day_key, mo_key, account_type, service_name, service_category, city_code,
         cast(s as decimal(15,2)) as total_spent, cast(n as bigint) as total_transactions,
         cast(sign(s) * ((cast(abs(s) * 100 as hugeint) + 50 * n) // (100 * n)) as decimal(10,2))
           as avg_transaction_value{extra_sel}
  from {name}_g
)"""


SUMMARY = summary_cte("summary", "facts", "2024-01-01", "2025-01-01")

CALENDAR = """,
calendar as (
  select cast(d - DATE '2024-01-01' + 1 as bigint) as date_key,
         strftime(d, '%Y%m%d') as calendar_date,
         cast(year(d) as varchar) || 'w' || lpad(cast(weekofyear(d) as varchar), 2, '0') as week_num,
         strftime(d, '%m') as month_num, strftime(d, '%b') as month_name,
         'Q' || cast(quarter(d) as varchar) as quarter_num,
         cast(year(d) as integer) as calendar_year, cast(dayofweek(d) as integer) as iso_dayofweek,
         dayname(d) as dayofweek_name
  from (select cast(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) as date) as d)
)"""

STAGED_COLS = "transaction_id, user_id, service_id, transaction_datetime, usage_amount, currency, batch_id, loaded_at"


def _with(ctes: str, body: str) -> str:
    return f"with recursive {ctes.strip()}\n{body}"


LOOKUP_DIMENSIONS_SQL = _with(LOOKUP, "select * from lk")

VALID_TRANSACTIONS_SQL = _with(LOOKUP, "select * exclude (reason) from lk where reason is null")

PRICE_TRANSACTIONS_SQL = _with(
    LOOKUP,
    """select transaction_id, batch_id, cast(transaction_datetime as date) as transaction_date,
       strftime(transaction_datetime, '%H:%M:%S.%f') as transaction_time, user_id, service_id,
       cast(a as decimal(10,2)) as amount, currency,
       cast(year(transaction_datetime) * 100 + month(transaction_datetime) as integer) as mo_key
from (select *, round(cast(usage_amount as decimal(20,2)) * price * (100 - discount), 2) as a
      from lk where reason is null)
where a is null or abs(a) < 100000000""",
)

DERIVE_TIME_KEYS_SQL = """select transaction_id, batch_id, transaction_datetime,
  cast(transaction_datetime as date) as transaction_date,
  strftime(transaction_datetime, '%H:%M:%S.%f') as transaction_time,
  cast(year(transaction_datetime) * 100 + month(transaction_datetime) as integer) as mo_key
from (select distinct * from usage_staged)"""

REJECTS_EXCLUDING_PLAN_SQL = _with(
    LOOKUP,
    """select transaction_id, batch_id, reason, user_id, service_id, transaction_datetime,
       usage_amount as amount, currency
from lk where reason in ('user', 'service', 'city')""",
)

REJECT_REASON_SUMMARY_SQL = _with(
    LOAD,
    """select mo_key, reason, count(*) as rejects, cast(sum(usage_amount) as decimal(20,2)) as usage_total,
       count(distinct user_id) as distinct_users
from rejects group by all""",
)

ASSIGN_SURROGATE_KEYS_SQL = _with(
    LOAD,
    f"""select batch_id, transaction_id, transaction_datetime,
       cast(coalesce(cast(strftime(transaction_datetime, '%Y%m%d') as bigint), 0) * 100000000
            + row_number() over (partition by batch_id, cast(transaction_datetime as date)
                order by transaction_id nulls last, transaction_datetime nulls last, user_id nulls last,
                         service_id nulls last, usage_amount nulls last, currency nulls last,
                         loaded_at nulls last) as bigint) as error_id
from rejects""",
)

LOAD_BATCH_SQL = _with(
    LOAD,
    """select batch_id, loaded_at, status,
       cast(case when status = 'Completed' then n_facts else 0 end as bigint) as records_processed,
       cast(case when status = 'Completed' then n_rejects else 0 end as bigint) as errors_logged
from outcome""",
)

FAILED_BATCH_REPORT_SQL = _with(
    LOAD,
    """select *, case when undated_facts > 0 then 'undated_fact' when overflow_facts > 0 then 'overflow'
                  when repeated_keys > 0 then 'repeated_key' else 'earlier_batch' end as rule
from (select o.batch_id, o.loaded_at,
       (select count(*) from f where f.batch_id = o.batch_id and f.transaction_datetime is null) as undated_facts,
       (select count(*) from f where f.batch_id = o.batch_id and abs(f.amt) >= 100000000) as overflow_facts,
       (select count(*) from (select 1 from f where f.batch_id = o.batch_id and f.transaction_datetime is not null
          group by transaction_id, mo_key having count(*) > 1)) as repeated_keys
      from outcome o where o.status = 'Failed')""",
)

RUN_METRICS_SQL = _with(
    LOAD,
    """select batch_id, cast(n_facts as bigint) as records_processed, cast(n_rejects as bigint) as errors_logged
from outcome where status = 'Completed'""",
)

FILTER_DATE_RANGE_SQL = _with(
    LOAD, "select * from facts where transaction_date between DATE '2024-01-01' and DATE '2025-01-01'"
)

WRITE_BY_MONTH_SQL = _with(LOAD, "select mo_key, count(*) as rows from facts group by 1")

WRITE_CLUSTERED_SQL = _with(
    LOAD, "select transaction_id, mo_key, user_id, transaction_date, amount from facts"
)

DAILY_SUMMARY_SQL = _with(LOAD + SUMMARY, "select * from summary")

DAILY_SUMMARY_BY_CURRENCY_SQL = _with(
    LOAD + summary_cte("summary", "facts", "2024-01-01", "2025-01-01", "currency"), "select * from summary"
)

REFRESH_SUMMARY_SQL = DAILY_SUMMARY_SQL

BACKFILL_SUMMARY_SQL = _with(
    LOAD + summary_cte("summary", "facts", "2024-01-01", "2025-06-30"), "select * from summary"
)

STREAM_DAILY_SUMMARY_SQL = _with(
    LOAD + summary_cte("summary", "facts", "1900-01-01", "2999-12-31"), "select * from summary"
)

REFRESH_LATE_DAYS_SQL = _with(
    LOAD
    + """,
late_batches as (select batch_id from outcome
  where loaded_at >= TIMESTAMP '2025-01-01 00:00:00' and loaded_at < TIMESTAMP '2025-07-02 00:00:00'),
touched as (select distinct transaction_date from facts where batch_id in (select batch_id from late_batches)),
eligible as (select * from facts where batch_id in (select batch_id from outcome
  where loaded_at < TIMESTAMP '2025-07-02 00:00:00'))"""
    + summary_cte("summary", "eligible", "1900-01-01", "2999-12-31"),
    "select * from summary where day_key in (select strftime(transaction_date, '%Y%m%d') from touched)",
)

REPLACE_DATE_RANGE_SQL = _with(
    LOAD
    + """,
early as (select * from facts where batch_id in (select batch_id from outcome
  where loaded_at < TIMESTAMP '2024-07-01 00:00:00'))"""
    + summary_cte("old_summary", "early", "2024-01-01", "2025-01-01")
    + summary_cte("new_summary", "facts", "2024-06-10", "2024-06-20"),
    """select * from old_summary where day_key not between '20240610' and '20240620'
union all select * from new_summary""",
)

LINKS = """,
links as (
  select x.transaction_id, x.mo_key, x.batch_id, s.report_id
  from facts x
  left join subscribers u on x.user_id = u.id
  left join services sv on x.service_id = sv.id
  left join summary s on s.day_key = strftime(x.transaction_date, '%Y%m%d')
    and s.account_type is not distinct from u.account_type
    and s.service_name is not distinct from sv.service_name
    and s.service_category is not distinct from sv.category
    and s.city_code is not distinct from rtrim(u.city_code)
)"""

LINK_FACTS_TO_SUMMARY_SQL = _with(LOAD + SUMMARY + LINKS, "select * from links")

LINK_CANDIDATES_SQL = _with(
    LOAD + SUMMARY,
    """select x.transaction_id, x.mo_key, s.report_id
from facts x join subscribers u on x.user_id = u.id join services sv on x.service_id = sv.id
join summary s on s.day_key = strftime(x.transaction_date, '%Y%m%d')
  and s.account_type = u.account_type and s.service_name = sv.service_name""",
)

SUMMARY_LINK_CHECK_SQL = _with(
    LOAD + SUMMARY + LINKS,
    """select s.report_id, s.total_transactions,
       cast((select count(*) from links l where l.report_id = s.report_id) as bigint) as linked_facts,
       cast((select count(*) from links l where l.report_id is not null
              and l.report_id not in (select report_id from summary)) as bigint) as orphan_links
from summary s""",
)

SUMMARY_RECONCILIATION_SQL = _with(
    LOAD + SUMMARY,
    """select coalesce(a.mo_key, b.mo_key) as mo_key, a.fact_amount, b.summary_amount,
       coalesce(a.fact_rows, 0) as fact_rows, coalesce(b.summary_rows, 0) as summary_rows
from (select mo_key, cast(sum(amount) as decimal(38,2)) as fact_amount, count(*) as fact_rows from facts
      where transaction_date between DATE '2024-01-01' and DATE '2025-01-01' group by 1) a
full join (select mo_key, cast(sum(total_spent) as decimal(38,2)) as summary_amount,
           cast(sum(total_transactions) as bigint) as summary_rows from summary group by 1) b
  on a.mo_key = b.mo_key""",
)

REPORT_SUMMARY_CALENDAR_SQL = _with(
    LOAD + SUMMARY + CALENDAR,
    "select s.*, c.* from summary s join calendar c on s.day_key = c.calendar_date",
)

_IN_CALENDAR = "summary where day_key in (select calendar_date from calendar)"

REPORT_MONTH_BY_PLAN_SQL = _with(
    LOAD + SUMMARY + CALENDAR,
    f"""select mo_key, account_type, cast(sum(total_spent) as decimal(25,2)) as total_spent,
       cast(sum(total_transactions) as bigint) as total_transactions
from {_IN_CALENDAR} group by all order by mo_key nulls last, account_type nulls last""",
)

REPORT_MONTH_BY_SERVICE_SQL = _with(
    LOAD + SUMMARY + CALENDAR,
    f"""select mo_key, service_name, cast(sum(total_spent) as decimal(25,2)) as total_spent,
       cast(sum(total_transactions) as bigint) as total_transactions
from {_IN_CALENDAR} group by all order by mo_key nulls last, service_name nulls last""",
)

REPORT_DAY_BY_CITY_SERVICE_SQL = _with(
    LOAD + SUMMARY + CALENDAR,
    f"""select s.mo_key, s.day_key as calendar_date, c.city_name, s.service_name,
       cast(sum(s.total_spent) as decimal(25,2)) as total_spent,
       cast(sum(s.total_transactions) as bigint) as total_transactions
from (select * from {_IN_CALENDAR}) s join city_keys c on s.city_code = c.ck
group by all order by 1 nulls last, 2 nulls last, 3 nulls last, 4 nulls last""",
)

MONTHLY_SPEND_BY_CITY_SQL = _with(
    LOAD + SUMMARY,
    """select mo_key, city_code, t as total_spent, n as total_transactions,
       cast(sign(t) * ((cast(abs(t) * 100 as hugeint) * 2 + n) // (2 * n)) / 100 as decimal(25,2)) as avg_spent
from (select mo_key, city_code, cast(sum(total_spent) as decimal(25,2)) as t,
             cast(sum(total_transactions) as bigint) as n from summary group by all)""",
)

MONTHLY_SPEND_BY_CATEGORY_SQL = _with(
    LOAD + SUMMARY,
    """select mo_key, service_category, cast(sum(total_spent) as decimal(25,2)) as total_spent,
       cast(sum(total_transactions) as bigint) as total_transactions from summary group by all""",
)

SERVICE_SHARE_BY_PLAN_SQL = _with(
    LOAD + SUMMARY,
    """select mo_key, account_type, service_name, spend,
       case when sum(spend) over (partition by mo_key, account_type) <> 0
            then cast(spend as double) / cast(sum(spend) over (partition by mo_key, account_type) as double) end as share
from (select mo_key, account_type, service_name, cast(sum(total_spent) as decimal(25,2)) as spend
      from summary group by all)""",
)

SUBSCRIBER_MONTHLY_SPEND_SQL = _with(
    LOAD,
    """select user_id, mo_key, cast(sum(amount) as decimal(20,2)) as spend, count(*) as transactions,
       count(distinct service_id) as services from facts group by all""",
)

STREAM_SUBSCRIBER_SPEND_SQL = SUBSCRIBER_MONTHLY_SPEND_SQL

TOP_SUBSCRIBERS_BY_MONTH_SQL = _with(
    LOAD,
    """select mo_key, cast(rank as integer) as rank, user_id, spend from (
  select mo_key, user_id, spend, row_number() over (partition by mo_key order by spend desc, user_id) as rank
  from (select user_id, mo_key, cast(sum(amount) as decimal(20,2)) as spend from facts group by all)
  where spend is not null) where rank <= 10""",
)

SUBSCRIBER_RUNNING_SPEND_SQL = _with(
    LOAD,
    """select user_id, transaction_date, day_spend,
       cast(sum(day_spend) over (partition by user_id order by transaction_date
            rows between unbounded preceding and current row) as decimal(38,2)) as running_spend
from (select user_id, transaction_date, cast(sum(amount) as decimal(20,2)) as day_spend from facts group by all)""",
)

CHECK_NOT_NULL_SQL = """
select 'usage_staged' as table_name, 'transaction_id' as column_name, count(*) filter (where transaction_id is null) as null_rows from usage_staged
union all select 'usage_staged', 'user_id', count(*) filter (where user_id is null) from usage_staged
union all select 'usage_staged', 'service_id', count(*) filter (where service_id is null) from usage_staged
union all select 'usage_staged', 'transaction_datetime', count(*) filter (where transaction_datetime is null) from usage_staged
union all select 'subscribers', 'id', count(*) filter (where id is null) from subscribers
union all select 'subscribers', 'user_name', count(*) filter (where user_name is null) from subscribers
union all select 'cities', 'code', count(*) filter (where code is null) from cities
union all select 'plans', 'account_type', count(*) filter (where account_type is null) from plans
union all select 'services', 'id', count(*) filter (where id is null) from services"""

CHECK_PRIMARY_KEY_SQL = """
with staged as (select distinct * from usage_staged)
select 'staging' as key_name, transaction_id, transaction_datetime, cast(null as integer) as mo_key, count(*) as occurrences
from staged where transaction_id is not null and transaction_datetime is not null
group by 1, 2, 3, 4 having count(*) > 1
union all
select 'fact', transaction_id, cast(null as timestamp), mo_key, count(*) from (
  select transaction_id, cast(year(transaction_datetime) * 100 + month(transaction_datetime) as integer) as mo_key
  from staged where transaction_id is not null and transaction_datetime is not null)
group by 1, 2, 3, 4 having count(*) > 1"""

CHECK_FOREIGN_KEYS_SQL = """
select 'usage_staged.user_id -> subscribers.id' as relation, cast(user_id as varchar) as orphan_value, count(*) as child_rows
from usage_staged where user_id is not null and user_id not in (select id from subscribers where id is not null) group by 1, 2
union all
select 'usage_staged.service_id -> services.id', cast(service_id as varchar), count(*)
from usage_staged where service_id is not null and service_id not in (select id from services where id is not null) group by 1, 2
union all
select 'subscribers.city_code -> cities.code', rtrim(city_code), count(*)
from subscribers where city_code is not null and rtrim(city_code) not in (select rtrim(code) from cities where code is not null) group by 1, 2
union all
select 'subscribers.account_type -> plans.account_type', account_type, count(*)
from subscribers where account_type is not null and account_type not in (select account_type from plans where account_type is not null) group by 1, 2
union all
select 'job_logs.job_id -> job_control.job_id', cast(job_id as varchar), count(*)
from job_logs where job_id is not null and job_id not in (select job_id from job_control where job_id is not null) group by 1, 2"""

CHECK_TYPE_BOUNDS_SQL = _with(
    LOOKUP,
    """select 'cities' as table_name, 'code' as column_name, count(*) filter (where length(rtrim(code)) > 6) as violations from cities
union all select 'cities', 'city_name', count(*) filter (where length(city_name) > 100) from cities
union all select 'plans', 'account_type', count(*) filter (where length(account_type) > 50) from plans
union all select 'services', 'service_name', count(*) filter (where length(service_name) > 100) from services
union all select 'services', 'category', count(*) filter (where length(category) > 50) from services
union all select 'subscribers', 'user_name', count(*) filter (where length(user_name) > 100) from subscribers
union all select 'subscribers', 'account_type', count(*) filter (where length(account_type) > 50) from subscribers
union all select 'subscribers', 'city_code', count(*) filter (where length(rtrim(city_code)) > 6) from subscribers
union all select 'usage_staged', 'currency', count(*) filter (where length(currency) > 10) from usage_staged
union all select 'usage_staged', 'amount', count(*) filter (where
  abs(round(cast(usage_amount as decimal(20,2)) * price * (100 - discount), 2)) >= 100000000) from lk where reason is null""",
)

CHECK_DATE_WINDOW_SQL = """select transaction_id, batch_id, transaction_datetime, loaded_at
from (select distinct * from usage_staged)
where transaction_datetime is not null and (transaction_datetime < TIMESTAMP '2024-01-01 00:00:00'
  or transaction_datetime >= TIMESTAMP '2026-01-01 00:00:00')"""

DUPLICATE_TRANSACTIONS_SQL = """
with d as (select distinct *, year(transaction_datetime) * 100 + month(transaction_datetime) as mo_key from usage_staged),
stored as (select transaction_id, count(*) as stored_rows, count(distinct batch_id) as batches
           from usage_staged group by 1 having count(*) >= 2),
flags as (
  select transaction_id, count(*) as distinct_rows, count(distinct mo_key) as months,
         count(distinct coalesce(cast(mo_key as varchar), 'null')) as month_values
  from d group by 1),
conflict as (select distinct transaction_id from d group by transaction_id, mo_key
             having count(distinct coalesce(cast(transaction_datetime as varchar), 'null')) > 1),
replay as (select distinct transaction_id from d group by transaction_id, transaction_datetime having count(*) > 1)
select s.transaction_id, s.stored_rows, f.distinct_rows, s.batches, f.months,
  case when s.transaction_id in (select transaction_id from conflict) then 'conflict'
       when s.transaction_id in (select transaction_id from replay) then 'replay'
       when f.month_values > 1 then 'other_month' else 'exact' end as kind
from stored s join flags f using (transaction_id)"""

LATE_ARRIVAL_PROFILE_SQL = """
select batch_id, min(loaded_at) as loaded_at, count(*) as rows, count(transaction_datetime) as dated_rows,
  count(*) filter (where cast(loaded_at as date) - cast(transaction_datetime as date) > 1) as late_rows,
  cast(max(cast(loaded_at as date) - cast(transaction_datetime as date)) as integer) as max_lateness_days,
  min(cast(transaction_datetime as date)) as earliest_date
from (select distinct * from usage_staged) group by 1"""

NEAR_MISS_KEYS_SQL = """
select 'account_type' as column_name, v as value, min(p.account_type) as matched_key, n as subscribers
from (select account_type as v, count(*) as n from subscribers where account_type is not null group by 1) s
join plans p on lower(trim(s.v)) = lower(trim(p.account_type))
where s.v not in (select account_type from plans where account_type is not null)
group by 1, 2, 4
union all
select 'city_code', v, min(c.code), n
from (select city_code as v, count(*) as n from subscribers where city_code is not null group by 1) s
join cities c on lower(trim(s.v)) = lower(trim(c.code))
where rtrim(s.v) not in (select rtrim(code) from cities where code is not null)
group by 1, 2, 4"""

CURRENCY_LABEL_PROFILE_SQL = _with(
    LOOKUP,
    """select currency, count(*) as rows, count(*) filter (where reason is null) as valid_rows,
       cast(sum(usage_amount) as decimal(20,2)) as usage_total,
       cast(count(*) as double) / (select count(*) from lk) as share
from lk group by 1""",
)

USAGE_OUTSIDE_SUBSCRIPTION_SQL = _with(
    LOOKUP,
    """select l.transaction_id, l.batch_id, l.user_id, cast(l.transaction_datetime as date) as transaction_date,
       u.start_date, u.end_date
from lk l join subscribers u on l.user_id = u.id
where l.reason is null and l.transaction_datetime is not null
  and (cast(l.transaction_datetime as date) < u.start_date
       or (u.end_date is not null and cast(l.transaction_datetime as date) > u.end_date))""",
)

RUN_HISTORY_SQL = """
select r.*, (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1e6 as duration_seconds,
  coalesce(l.messages, 0) as messages, l.last_message_at
from job_control r left join (select job_id, count(*) as messages, max(log_timestamp) as last_message_at
  from job_logs group by 1) l using (job_id)"""

OPEN_RUNS_SQL = """select job_id, job_name, start_time,
  (epoch_us(TIMESTAMP '2025-07-02 00:00:00') - epoch_us(start_time)) / 3.6e9 as age_hours
from job_control where status = 'Running'"""

RUN_LOG_MESSAGES_SQL = """select job_id, case when job_name = 'summary_refresh'
  then 'Summary job finalized with status: ' || coalesce(status, '') || '. Records processed: '
       || coalesce(cast(records_processed as varchar), '') || '.'
  else 'Job ' || coalesce(status, '') || ' completed. Processed: ' || coalesce(cast(records_processed as varchar), '')
       || ', Errors: ' || coalesce(cast(errors_logged as varchar), '') end as message
from job_control where status is distinct from 'Running'"""

APPLY_RETENTION_SQL = """
select 'job_control' as table_name, job_id as record_id from job_control where start_time >= TIMESTAMP '2025-06-01 00:00:00'
union all
select 'job_logs', log_id from job_logs where log_timestamp >= TIMESTAMP '2025-06-01 00:00:00'"""

JOB_DAILY_STATS_SQL = """
select job_name, cast(start_time as date) as run_date, count(*) as runs,
  count(*) filter (where status = 'Completed') as completed,
  count(*) filter (where status = 'Failed') as failed,
  count(*) filter (where status = 'Running') as running,
  sum(records_processed) as records,
  avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) as avg_duration_seconds
from job_control group by 1, 2"""

LOAD_DIMENSIONS_SQL = """
with ck as (select distinct rtrim(code) as c from cities where code is not null),
pk as (select distinct account_type as a from plans where account_type is not null)
select 'cities' as table_name, 'not_null' as check_name, count(*) filter (where code is null) as violations from cities
union all select 'cities', 'primary_key', coalesce(sum(n), 0) from (select count(*) as n from cities where code is not null group by rtrim(code) having count(*) > 1)
union all select 'cities', 'length', count(*) filter (where length(rtrim(code)) > 6 or length(city_name) > 100) from cities
union all select 'plans', 'not_null', count(*) filter (where account_type is null) from plans
union all select 'plans', 'primary_key', coalesce(sum(n), 0) from (select count(*) as n from plans where account_type is not null group by account_type having count(*) > 1)
union all select 'plans', 'length', count(*) filter (where length(account_type) > 50) from plans
union all select 'services', 'not_null', count(*) filter (where id is null) from services
union all select 'services', 'primary_key', coalesce(sum(n), 0) from (select count(*) as n from services where id is not null group by id having count(*) > 1)
union all select 'services', 'length', count(*) filter (where length(service_name) > 100 or length(category) > 50) from services
union all select 'subscribers', 'not_null', count(*) filter (where id is null or user_name is null) from subscribers
union all select 'subscribers', 'primary_key', coalesce(sum(n), 0) from (select count(*) as n from subscribers where id is not null group by id having count(*) > 1)
union all select 'subscribers', 'foreign_key', count(*) filter (where (city_code is not null and rtrim(city_code) not in (select c from ck))
  or (account_type is not null and account_type not in (select a from pk))) from subscribers
union all select 'subscribers', 'length', count(*) filter (where length(user_name) > 100 or length(account_type) > 50
  or length(rtrim(city_code)) > 6) from subscribers"""

STAGE_TRANSACTIONS_SQL = f"select distinct {STAGED_COLS} from usage_staged"

BUILD_WAREHOUSE_SQL = _with(
    LOAD + SUMMARY,
    """select (select count(*) from staged) as staged_rows, (select count(*) from facts) as facts,
       (select count(*) from rejects) as rejects,
       (select count(*) from outcome where status = 'Failed') as failed_batches,
       (select count(*) from summary) as summary_rows,
       (select cast(sum(total_spent) as decimal(38,2)) from summary) as total_spent,
       (select cast(sum(total_transactions) as bigint) from summary) as linked_facts""",
)

STREAM_REJECT_MONITOR_SQL = _with(
    LOOKUP,
    """select batch_id, reason, count(*) as rejects,
       cast(count(*) as double) / (select count(*) from lk b where b.batch_id = lk.batch_id) as share
from lk where reason is not null group by 1, 2""",
)

HOURLY_USAGE_WINDOWS_SQL = _with(
    LOOKUP,
    """select time_bucket(INTERVAL 1 HOUR, transaction_datetime) as window_start,
       time_bucket(INTERVAL 1 HOUR, transaction_datetime) + INTERVAL 1 HOUR as window_end,
       count(*) as rows, cast(sum(usage_amount) as decimal(20,2)) as usage_total,
       count(distinct user_id) as subscribers
from lk where reason is null and transaction_datetime is not null group by 1, 2""",
)


DAILY_SUMMARY_ALL_DATES_SQL = STREAM_DAILY_SUMMARY_SQL

CALENDAR_COVERAGE_SQL = _with(
    LOAD + summary_cte("summary", "facts", "1900-01-01", "2999-12-31") + CALENDAR,
    """select day_key, mo_key, count(*) as summary_rows, cast(sum(total_transactions) as bigint) as total_transactions,
       cast(sum(total_spent) as decimal(25,2)) as total_spent
from summary where day_key not in (select calendar_date from calendar) group by 1, 2""",
)

SUBSCRIBER_COHORTS_SQL = _with(
    LOAD,
    """select cohort_month, months_since, cohort_size, active, active / cohort_size as retention
from (select cast(strftime(u.start_date, '%Y%m') as integer) as cohort_month,
        cast(datediff('month', u.start_date, x.transaction_date) as integer) as months_since,
        count(distinct u.id) as active
      from facts x join subscribers u on x.user_id = u.id where u.start_date is not null group by 1, 2)
join (select cast(strftime(start_date, '%Y%m') as integer) as cohort_month, count(*) as cohort_size
      from subscribers where start_date is not null group by 1) using (cohort_month)
where months_since >= 0""",
)

RETRY_FAILED_BATCHES_SQL = _with(
    LOAD
    + """,
retried as (
  select l.*, f.mo_key, f.amt, o.loaded_at as arrived,
         count(f.batch_id) over (partition by l.batch_id, l.transaction_id, f.mo_key) as holders,
         (l.transaction_id, f.mo_key) in (select (transaction_id, mo_key) from facts) as is_stored
  from lk l join outcome o on l.batch_id = o.batch_id and o.status = 'Failed'
  left join f on l.reason is null and f.batch_id = l.batch_id and f.transaction_id = l.transaction_id
    and f.transaction_datetime is not distinct from l.transaction_datetime
    and f.user_id = l.user_id and f.service_id = l.service_id
    and f.usage_amount is not distinct from l.usage_amount and f.currency is not distinct from l.currency
),
judged as (
  select *, case when reason is not null then 'rejected' when transaction_datetime is null then 'undated'
                 when abs(amt) >= 100000000 then 'overflow'
                 when holders > 1 or is_stored then 'repeated' else 'stored' end as alone
  from retried
),
settled as (
  select *, case when alone = 'stored' and exists (
              select 1 from judged e where e.alone = 'stored' and e.transaction_id = j.transaction_id
                and e.mo_key = j.mo_key and (e.arrived, e.batch_id) < (j.arrived, j.batch_id))
            then 'repeated' else alone end as outcome
  from judged j
)""",
    """select transaction_id, batch_id, transaction_datetime, outcome,
       cast(case when outcome = 'stored' then amt end as decimal(10,2)) as amount from settled""",
)

REPROCESS_REJECTS_SQL = _with(
    LOAD
    + f""",
near as ({NEAR_MISS_KEYS_SQL}),
corrected as (
  select u.id, coalesce(p.matched_key, u.account_type) as account_type,
         rtrim(coalesce(c.matched_key, u.city_code)) as city_code
  from subscribers u
  left join near p on p.column_name = 'account_type' and p.value = u.account_type
  left join near c on c.column_name = 'city_code' and c.value = u.city_code
),
again as (
  select r.* exclude (discount, price, account_type, city_code), p.discount, sv.price,
         case when u.id is null then 'user' when sv.id is null then 'service'
              when c.ck is null then 'city' when p.account_type is null then 'plan' end as now,
         round(cast(r.usage_amount as decimal(20,2)) * sv.price * (100 - p.discount), 2) as amt
  from rejects r left join corrected u on r.user_id = u.id left join services sv on r.service_id = sv.id
  left join city_keys c on u.city_code = c.ck left join plans p on u.account_type = p.account_type
),
judged as (
  select *, case when now is not null then now when transaction_datetime is null then 'undated'
                 when abs(amt) >= 100000000 then 'overflow'
                 when count(*) filter (where now is null) over (partition by transaction_id, mo_key) > 1
                   or (transaction_id, mo_key) in (select (transaction_id, mo_key) from facts) then 'repeated'
                 else 'stored' end as outcome
  from again
)""",
    """select transaction_id, batch_id, transaction_datetime, reason, outcome,
       cast(case when outcome = 'stored' then amt end as decimal(10,2)) as amount from judged""",
)

UPDATE_WAREHOUSE_SQL = _with(
    LOAD + summary_cte("summary", "facts", "1900-01-01", "2999-12-31"),
    """select x.transaction_id, x.mo_key, x.batch_id, s.report_id
from facts x join subscribers u on x.user_id = u.id join services sv on x.service_id = sv.id
join summary s on s.day_key = strftime(x.transaction_date, '%Y%m%d')
  and s.account_type is not distinct from u.account_type and s.service_name is not distinct from sv.service_name
  and s.service_category is not distinct from sv.category and s.city_code is not distinct from rtrim(u.city_code)
where x.transaction_date in (
  select transaction_date from facts join outcome using (batch_id) where loaded_at >= TIMESTAMP '2025-06-01 00:00:00')""",
)

CLOSE_RUNS_SQL = _with(
    LOAD
    + """,
closed as (
  select batch_id, 'usage_load' as job_name, loaded_at as start_time, loaded_at as end_time, status,
         case when status = 'Completed' then n_facts else 0 end as records_processed,
         case when status = 'Completed' then n_rejects else 0 end as errors_logged, 1 as messages
  from outcome
  union all
  select null, job_name, start_time, end_time, status, records_processed, errors_logged,
         (select count(*) from job_logs l where l.job_id = j.job_id
            and l.log_timestamp >= (select max(loaded_at) from outcome) - INTERVAL 30 DAY)
  from job_control j
)""",
    "select * from closed where start_time >= (select max(loaded_at) from outcome) - INTERVAL 30 DAY",
)


DRAIN_STAGING_SQL = _with(
    LOAD, f"select {STAGED_COLS} from staged where batch_id in (select batch_id from outcome where status = 'Failed')"
)

ISSUE_BILLS_SQL = _with(
    LOAD,
    """select user_id, bill_month,
  cast(coalesce(sum(amount) filter (where mo_key = bill_month), 0) as decimal(20,2)) as current_amount,
  cast(coalesce(sum(amount) filter (where mo_key < bill_month), 0) as decimal(20,2)) as carried_amount,
  cast(coalesce(sum(amount), 0) as decimal(20,2)) as total, count(*) as transactions
from (
  select f.*, greatest(mo_key, cast(strftime(loaded_at - interval 1 day, '%Y%m') as integer)) as bill_month
  from facts f join outcome using (batch_id)
) group by 1, 2""",
)

SPEND_LIMIT_ALERTS_SQL = _with(
    LOAD,
    """select user_id, mo_key, batch_id, loaded_at, cast(spend as decimal(20,2)) as spend from (
  select *, sum(amount) over (partition by user_id, mo_key order by loaded_at, batch_id) as spend
  from (select user_id, mo_key, batch_id, sum(amount) as amount from facts group by all) join outcome using (batch_id)
) where spend > 10000000 qualify row_number() over (partition by user_id, mo_key order by loaded_at, batch_id) = 1""",
)

# The load of both deliveries together; rows that came later take the arrival time of their batch.
_DELIVERED = "transaction_id, user_id, service_id, transaction_datetime, usage_amount, currency, batch_id"
LATE_BATCH_ROWS_SQL = _with(
    LOAD.replace(
        "select distinct * from usage_staged",
        f"""select {STAGED_COLS} from (select {_DELIVERED} from usage_staged union select {_DELIVERED} from usage_late)
  join (
    select batch_id, coalesce(min(s.loaded_at), min(l.arrived_at)) as loaded_at
    from usage_late l full join usage_staged s using (batch_id) group by 1
  ) using (batch_id)""",
    ),
    f"""select lk.transaction_id, lk.batch_id, lk.transaction_datetime,
  case when again then 'repeated' when status = 'Failed' then 'failed' when reason is not null then 'rejected' else 'stored' end as outcome,
  case when not again and status = 'Completed' and reason is null
       then cast(round(cast(lk.usage_amount as decimal(20,2)) * price * (100 - discount), 2) as decimal(10,2)) end as amount
from lk join outcome o on o.batch_id = lk.batch_id join (
  select *, exists (select 1 from usage_staged s where {" and ".join(f"s.{c} is not distinct from l.{c}" for c in _DELIVERED.split(", "))}) as again
  from (select distinct {_DELIVERED} from usage_late) l
) late on {" and ".join(f"lk.{c} is not distinct from late.{c}" for c in _DELIVERED.split(", "))}""",
)


def oracle_statements() -> dict[str, str]:
    """Name of the query function in :mod:`meterwise.plans` -> DuckDB statement."""
    return {
        "lookup_dimensions": LOOKUP_DIMENSIONS_SQL,
        "valid_transactions": VALID_TRANSACTIONS_SQL,
        "price_transactions": PRICE_TRANSACTIONS_SQL,
        "derive_time_keys": DERIVE_TIME_KEYS_SQL,
        "rejects_excluding_plan": REJECTS_EXCLUDING_PLAN_SQL,
        "reject_reason_summary": REJECT_REASON_SUMMARY_SQL,
        "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS_SQL,
        "load_batch": LOAD_BATCH_SQL,
        "stream_load": LOAD_BATCH_SQL,
        "run_metrics": RUN_METRICS_SQL,
        "failed_batch_report": FAILED_BATCH_REPORT_SQL,
        "filter_date_range": FILTER_DATE_RANGE_SQL,
        "write_by_month": WRITE_BY_MONTH_SQL,
        "write_clustered": WRITE_CLUSTERED_SQL,
        "daily_summary": DAILY_SUMMARY_SQL,
        "daily_summary_by_currency": DAILY_SUMMARY_BY_CURRENCY_SQL,
        "refresh_summary": REFRESH_SUMMARY_SQL,
        "backfill_summary": BACKFILL_SUMMARY_SQL,
        "stream_daily_summary": STREAM_DAILY_SUMMARY_SQL,
        "refresh_late_days": REFRESH_LATE_DAYS_SQL,
        "replace_date_range": REPLACE_DATE_RANGE_SQL,
        "link_facts_to_summary": LINK_FACTS_TO_SUMMARY_SQL,
        "link_candidates": LINK_CANDIDATES_SQL,
        "summary_link_check": SUMMARY_LINK_CHECK_SQL,
        "summary_reconciliation": SUMMARY_RECONCILIATION_SQL,
        "subscriber_monthly_spend": SUBSCRIBER_MONTHLY_SPEND_SQL,
        "stream_subscriber_spend": STREAM_SUBSCRIBER_SPEND_SQL,
        "top_subscribers_by_month": TOP_SUBSCRIBERS_BY_MONTH_SQL,
        "subscriber_running_spend": SUBSCRIBER_RUNNING_SPEND_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_primary_key": CHECK_PRIMARY_KEY_SQL,
        "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
        "check_type_bounds": CHECK_TYPE_BOUNDS_SQL,
        "check_date_window": CHECK_DATE_WINDOW_SQL,
        "duplicate_transactions": DUPLICATE_TRANSACTIONS_SQL,
        "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
        "near_miss_keys": NEAR_MISS_KEYS_SQL,
        "currency_label_profile": CURRENCY_LABEL_PROFILE_SQL,
        "usage_outside_subscription": USAGE_OUTSIDE_SUBSCRIPTION_SQL,
        "run_history": RUN_HISTORY_SQL,
        "open_runs": OPEN_RUNS_SQL,
        "run_log_messages": RUN_LOG_MESSAGES_SQL,
        "apply_retention": APPLY_RETENTION_SQL,
        "job_daily_stats": JOB_DAILY_STATS_SQL,
        "load_dimensions": LOAD_DIMENSIONS_SQL,
        "stage_transactions": STAGE_TRANSACTIONS_SQL,
        "build_warehouse": BUILD_WAREHOUSE_SQL,
        "stream_reject_monitor": STREAM_REJECT_MONITOR_SQL,
        "hourly_usage_windows": HOURLY_USAGE_WINDOWS_SQL,
        "daily_summary_all_dates": DAILY_SUMMARY_ALL_DATES_SQL,
        "subscriber_cohorts": SUBSCRIBER_COHORTS_SQL,
        "retry_failed_batches": RETRY_FAILED_BATCHES_SQL,
        "reprocess_rejects": REPROCESS_REJECTS_SQL,
        "update_warehouse": UPDATE_WAREHOUSE_SQL,
        "close_runs": CLOSE_RUNS_SQL,
        "drain_staging": DRAIN_STAGING_SQL,
        "issue_bills": ISSUE_BILLS_SQL,
        "spend_limit_alerts": SPEND_LIMIT_ALERTS_SQL,
        "late_batch_rows": LATE_BATCH_ROWS_SQL,
    }
