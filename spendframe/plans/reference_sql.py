"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each constant is a complete query over the stored tables registered as views
under their own names. ``LEDGER`` restates the cleaning rules and row sets
(L, B, E, I) for the reporting day 2026-03-20; exact half-to-even rounding
of ratios is done on integer cents so no floating point is involved.
"""

from __future__ import annotations

LEDGER = """
WITH L AS (
    SELECT id, user_id, date,
           COALESCE(amount, 0)::DECIMAL(18,2) AS amount,
           COALESCE(category, 'Other') AS category,
           COALESCE(currency, 'EUR') AS currency,
           COALESCE(subscription, 0) AS subscription,
           COALESCE(recurrence, 'monthly') AS recurrence,
           COALESCE(note, '') AS note,
           CASE WHEN lower(type) = 'income' OR COALESCE(amount, 0) < 0 THEN 'income' ELSE 'expense' END AS type
    FROM (SELECT DISTINCT id, user_id, date, amount, category, currency, subscription, recurrence, note, type
          FROM expenses WHERE date IS NOT NULL)
),
B AS (SELECT * FROM L WHERE date >= DATE '2024-03-20'),
E AS (SELECT * FROM B WHERE type = 'expense'),
I AS (SELECT * FROM B WHERE type = 'income'),
M AS (SELECT * FROM E WHERE date >= DATE '2026-03-01' AND date < DATE '2026-04-01')
"""


def _half_even(num_cents: str, den: str) -> str:
    """SQL for round-half-even(num_cents / den) in cents, both integers (den > 0)."""
    q = f"(({num_cents}) // ({den}))"
    r = f"(({num_cents}) - {q} * ({den}))"
    return (f"(CASE WHEN 2 * {r} > ({den}) THEN {q} + 1 WHEN 2 * {r} = ({den}) "
            f"THEN {q} + ({q} % 2) ELSE {q} END)")


def _pct_one_place(part: str, whole: str) -> str:
    """100 × part / whole rounded half to even to one decimal, for decimals of two places."""
    num = f"(({part}) * 100)::HUGEINT * 1000"
    den = f"(({whole}) * 100)::HUGEINT"
    return f"({_half_even(num, den)}::DOUBLE / 10)"


MONTHLY_TOTALS = LEDGER + """
SELECT user_id, strftime(date, '%Y-%m') AS month, SUM(abs(amount))::DECIMAL(18,2) AS total
FROM E GROUP BY ALL
"""

MONTHLY_CATEGORY_TOTALS = LEDGER + """
SELECT user_id, strftime(date, '%Y-%m') AS month, category, SUM(abs(amount))::DECIMAL(18,2) AS total,
       COUNT(*) AS count
FROM E GROUP BY ALL
"""

CATEGORY_TOTALS = LEDGER + """
SELECT user_id, category, SUM(abs(amount))::DECIMAL(18,2) AS total FROM E GROUP BY ALL
"""

WEEKDAY_TOTALS = LEDGER + """
SELECT user_id, dayname(date) AS weekday, isodow(date)::INTEGER AS weekday_index,
       SUM(abs(amount))::DECIMAL(18,2) AS total
FROM E GROUP BY ALL
UNION ALL
SELECT p.id, w.weekday, w.weekday_index, 0::DECIMAL(18,2)
FROM profiles p
CROSS JOIN (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
                   ('Saturday', 6), ('Sunday', 7)) AS w(weekday, weekday_index)
WHERE p.id NOT IN (SELECT user_id FROM E)
"""

DAILY_CALENDAR = LEDGER + """
SELECT user_id, date, dayname(date) AS weekday, SUM(abs(amount))::DECIMAL(18,2) AS total FROM E GROUP BY ALL
"""

ACTIVE_MONTHS = LEDGER + """
SELECT DISTINCT user_id, strftime(date, '%Y-%m') AS month FROM B
"""

CASHFLOW_KPIS = LEDGER + """
, agg AS (
    SELECT user_id,
           SUM(abs(amount)) FILTER (WHERE type = 'expense') AS spent,
           SUM(abs(amount)) FILTER (WHERE type = 'income') AS income,
           COUNT(*) FILTER (WHERE type = 'expense') AS n_exp,
           MAX(abs(amount)) FILTER (WHERE type = 'expense') AS max_e,
           COUNT(*) AS n_rows, COUNT(DISTINCT date) AS days
    FROM B GROUP BY user_id
), u AS (
    SELECT p.id AS user_id, COALESCE(spent, 0)::DECIMAL(18,2) AS spent, COALESCE(income, 0)::DECIMAL(18,2) AS income,
           n_exp, max_e, COALESCE(n_rows, 0) AS n_rows, COALESCE(days, 0) AS days
    FROM profiles p LEFT JOIN agg ON agg.user_id = p.id
)
SELECT user_id, spent, income, (income - spent)::DECIMAL(18,2) AS net, (income - spent) >= 0 AS net_ok,
       CASE WHEN n_exp > 0 THEN (""" + _half_even("(spent * 100)::HUGEINT", "n_exp") + """::DECIMAL(38,0) / 100)::DECIMAL(18,2) END
           AS mean_expense,
       COALESCE(max_e, 0)::DECIMAL(18,2) AS max_expense,
       n_rows::BIGINT AS rows, days::BIGINT AS active_days,
       CASE WHEN days > 0 THEN (""" + _half_even("(spent * 100)::HUGEINT", "days") + """::DECIMAL(38,0) / 100)::DECIMAL(18,2)
            ELSE 0::DECIMAL(18,2) END AS per_active_day
FROM u
"""

MONTH_FORECAST = LEDGER + """
, s AS (SELECT user_id, SUM(amount) AS s FROM B
        WHERE date >= DATE '2026-03-01' AND date < DATE '2026-04-01' GROUP BY user_id)
SELECT p.id AS user_id, COALESCE(s.s::DOUBLE / 20 * 31, 0) AS forecast
FROM profiles p LEFT JOIN s ON s.user_id = p.id
"""

CATEGORY_SHARE = LEDGER + """
, t AS (SELECT user_id, category, SUM(abs(amount))::DECIMAL(18,2) AS total FROM E GROUP BY ALL),
w AS (SELECT *, SUM(total) OVER (PARTITION BY user_id) AS user_total FROM t)
SELECT user_id, category, total,
       CASE WHEN user_total = 0 THEN 0 ELSE """ + _pct_one_place("total", "user_total") + """ END AS share_pct
FROM w
"""

CATEGORY_PARETO = LEDGER + """
, t AS (SELECT user_id, category, SUM(abs(amount))::DECIMAL(18,2) AS total FROM E GROUP BY ALL),
w AS (SELECT *, SUM(total) OVER (PARTITION BY user_id) AS user_total,
             ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY total DESC, category) AS rank,
             SUM(total) OVER (PARTITION BY user_id ORDER BY total DESC, category
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM t)
SELECT user_id, category, rank::INTEGER AS rank, total,
       CASE WHEN user_total = 0 THEN 0 ELSE """ + _pct_one_place("running", "user_total") + """ END AS cum_pct
FROM w
"""

PARETO_CUTOFF = CATEGORY_PARETO.replace("SELECT user_id, category, rank::INTEGER AS rank, total,", """, p AS (
SELECT user_id, category, rank::INTEGER AS rank, total,""").rstrip() + """
)
SELECT user_id, greatest(COUNT(*) FILTER (WHERE cum_pct <= 80), 1)::INTEGER AS categories FROM p GROUP BY user_id
"""

TOP_CATEGORY = LEDGER + """
, t AS (SELECT user_id, category, SUM(abs(amount))::DECIMAL(18,2) AS total FROM E GROUP BY ALL)
SELECT user_id, category, total FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY total DESC, category) AS r FROM t)
WHERE r = 1
"""

DATE_RANGE_PRESETS = LEDGER + """
, bounds AS (SELECT user_id, MIN(date) AS lo, MAX(date) AS hi FROM B GROUP BY user_id),
u AS (SELECT p.id AS user_id, COALESCE(lo, DATE '2026-03-01') AS lo, COALESCE(hi, DATE '2026-03-20') AS hi
      FROM profiles p LEFT JOIN bounds ON bounds.user_id = p.id)
SELECT user_id, preset, greatest(COALESCE(s, lo), lo) AS start, hi AS "end"
FROM u CROSS JOIN (VALUES ('this_month', DATE '2026-03-01'), ('last_30_days', DATE '2026-02-19'),
                          ('last_90_days', DATE '2025-12-21'), ('year_to_date', DATE '2026-01-01'),
                          ('all_time', NULL::DATE)) AS v(preset, s)
"""

LEDGER_FILTER = LEDGER + """
SELECT id, user_id, date, category, amount, type FROM B
WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AND category IN ('Food', 'Cafe')
"""

MONEY_FORMAT = LEDGER + """
SELECT id, replace(format('{:,.2f}', amount::DOUBLE), ',', ' ') || ' EUR' AS text FROM L
"""

CONVERT_FROM_BASE = LEDGER + """
SELECT id, c.currency, round_even(amount::DECIMAL(38,2) * c.rate::DECIMAL(18,4), 2)::DECIMAL(18,2) AS value
FROM L CROSS JOIN (VALUES ('EUR', 1.00::DECIMAL(18,10)), ('USD', 1.08::DECIMAL(18,10)),
                          ('UAH', 50::DECIMAL(18,10))) AS c(currency, rate)
"""

CONVERT_TO_BASE = """
SELECT change_id,
       round_even(amount * COALESCE(r.rate, 1::DECIMAL(18,10)), 2)::DECIMAL(18,2) AS amount_eur,
       r.rate IS NULL AS missing_rate
FROM (SELECT *, CASE WHEN trim(COALESCE(currency, '')) = '' THEN 'EUR' ELSE currency END AS cur
      FROM expense_changes WHERE amount IS NOT NULL) c
LEFT JOIN (VALUES ('EUR', 1::DECIMAL(18,10)), ('USD', 0.93::DECIMAL(18,10)), ('UAH', 0.02::DECIMAL(18,10)))
     AS r(code, rate) ON r.code = c.cur
"""

SAVINGS_SCAN = """
SELECT id, user_id, name, COALESCE(target, 0)::DECIMAL(18,2) AS target, COALESCE(saved, 0)::DECIMAL(18,2) AS saved
FROM savings_goals
"""

BUDGET_SCAN = """
SELECT p.id AS user_id, NULL::VARCHAR AS category, b.monthly_limit
FROM profiles p LEFT JOIN budgets b ON b.user_id = p.id
UNION ALL
SELECT user_id, category, monthly_limit FROM category_budgets
WHERE category IS NOT NULL AND monthly_limit IS NOT NULL
"""

SAVINGS_GOAL_PROGRESS = """
SELECT id, user_id,
       CASE WHEN COALESCE(target, 0) > 0
            THEN greatest(0, least(COALESCE(saved, 0)::DOUBLE / target::DOUBLE, 1)) ELSE 0 END AS progress
FROM savings_goals
"""

BUDGET_REMAINING = LEDGER + """
, s AS (SELECT user_id, SUM(abs(amount)) AS spent FROM M GROUP BY user_id),
j AS (SELECT p.id AS user_id, COALESCE(s.spent, 0)::DECIMAL(18,2) AS spent, b.monthly_limit AS "limit"
      FROM profiles p LEFT JOIN s ON s.user_id = p.id LEFT JOIN budgets b ON b.user_id = p.id),
k AS (SELECT *, CASE WHEN "limit" IS NULL THEN NULL ELSE greatest("limit" - spent, 0)::DECIMAL(18,2) END AS "left"
      FROM j)
SELECT user_id, spent, "limit", "left",
       CASE WHEN "limit" IS NULL THEN NULL WHEN "left" <= 0 THEN 'over_budget'
            WHEN "left"::DOUBLE / "limit"::DOUBLE < 0.2 THEN 'running_low' ELSE 'on_track' END AS status
FROM k
"""

BUDGET_PACING = BUDGET_REMAINING.replace("SELECT user_id, spent, \"limit\", \"left\",", """, r AS (
SELECT user_id, spent, "limit", "left",""").rstrip() + """
)
SELECT user_id, spent::DOUBLE / "limit"::DOUBLE AS used, 20.0 / 31.0 AS elapsed,
       spent::DOUBLE / "limit"::DOUBLE - 20.0 / 31.0 AS delta,
       CASE WHEN spent::DOUBLE / "limit"::DOUBLE - 20.0 / 31.0 > 0.08 THEN 'too_fast'
            WHEN spent::DOUBLE / "limit"::DOUBLE - 20.0 / 31.0 < -0.08 THEN 'ahead' ELSE 'on_pace' END AS pace,
       "left"::DOUBLE / 11 AS daily_cap
FROM r WHERE "limit" IS NOT NULL AND "limit" <> 0
"""

CATEGORY_BUDGET_STATUS = LEDGER + """
, s AS (SELECT user_id, category, SUM(abs(amount)) AS spent FROM M GROUP BY ALL),
lim AS (SELECT * FROM category_budgets
        WHERE category IS NOT NULL AND monthly_limit IS NOT NULL AND user_id IN (SELECT user_id FROM M)),
j AS (SELECT lim.user_id, lim.category, COALESCE(s.spent, 0)::DECIMAL(18,2) AS spent, lim.monthly_limit AS "limit"
      FROM lim LEFT JOIN s ON s.user_id = lim.user_id AND s.category = lim.category)
SELECT user_id, category, spent, "limit",
       CASE WHEN "limit" > 0 THEN """ + _pct_one_place("spent", '"limit"') + """ ELSE 0 END AS pct,
       CASE WHEN "limit" > 0 THEN spent > "limit" ELSE false END AS over
FROM j
"""

BUDGET_ALERTS = CATEGORY_BUDGET_STATUS.replace("SELECT user_id, category, spent, \"limit\",\n       CASE WHEN \"limit\" > 0 THEN", """, cs AS (
SELECT user_id, category, spent, "limit",
       CASE WHEN "limit" > 0 THEN""").rstrip() + """
), s2 AS (SELECT user_id, SUM(abs(amount)) AS spent FROM M GROUP BY user_id),
br AS (SELECT p.id AS user_id, COALESCE(s2.spent, 0)::DECIMAL(18,2) AS spent, b.monthly_limit AS "limit"
       FROM profiles p LEFT JOIN s2 ON s2.user_id = p.id LEFT JOIN budgets b ON b.user_id = p.id),
bk AS (SELECT *, CASE WHEN "limit" IS NULL THEN NULL ELSE greatest("limit" - spent, 0)::DECIMAL(18,2) END AS "left"
       FROM br),
bs AS (SELECT *, CASE WHEN "limit" IS NULL THEN NULL WHEN "left" <= 0 THEN 'over_budget'
                      WHEN "left"::DOUBLE / "limit"::DOUBLE < 0.2 THEN 'running_low' ELSE 'on_track' END AS status
       FROM bk)
SELECT user_id, 'overall' AS kind, NULL::VARCHAR AS category, status, spent, "limit" FROM bs
WHERE status IN ('over_budget', 'running_low')
UNION ALL
SELECT user_id, 'category', category, 'over_budget', spent, "limit" FROM cs WHERE over
"""

SAVINGS_SUMMARY = LEDGER + """
, g AS (SELECT user_id, SUM(COALESCE(saved, 0)) AS saved, SUM(COALESCE(target, 0)) AS target
        FROM savings_goals GROUP BY user_id),
s AS (SELECT user_id, SUM(abs(amount)) AS spent FROM E GROUP BY user_id),
j AS (SELECT p.id AS user_id, COALESCE(g.saved, 0)::DECIMAL(18,2) AS saved,
             COALESCE(g.target, 0)::DECIMAL(18,2) AS target, COALESCE(s.spent, 0)::DECIMAL(18,2) AS spent
      FROM profiles p LEFT JOIN g ON g.user_id = p.id LEFT JOIN s ON s.user_id = p.id)
SELECT user_id, saved, target,
       CASE WHEN target > 0 THEN 100.0 * saved::DOUBLE / target::DOUBLE ELSE 0 END AS pct_complete,
       spent,
       CASE WHEN saved + spent > 0 THEN 100.0 * saved::DOUBLE / (saved::DOUBLE + spent::DOUBLE) ELSE 0 END
           AS savings_rate
FROM j
"""

FINANCIAL_HEALTH = SAVINGS_SUMMARY.replace("SELECT user_id, saved, target,\n       CASE WHEN target > 0", """, ss AS (
SELECT user_id, saved, target,
       CASE WHEN target > 0""").rstrip() + """
), daily AS (SELECT user_id, date, SUM(abs(amount))::DOUBLE AS t FROM E GROUP BY ALL),
cons AS (SELECT user_id, COUNT(*) AS n_days, stddev_samp(t) AS sd, AVG(t) AS mean FROM daily GROUP BY user_id),
ms AS (SELECT user_id, SUM(abs(amount)) AS month_spent FROM M GROUP BY user_id),
parts AS (
    SELECT p.id AS user_id, cons.n_days,
           CASE WHEN b.monthly_limit IS NULL OR b.monthly_limit <= 0 THEN 70.0
                WHEN COALESCE(ms.month_spent, 0)::DOUBLE / b.monthly_limit::DOUBLE <= 0.75 THEN 95.0
                ELSE greatest(20.0, 95.0 - 120.0 * (COALESCE(ms.month_spent, 0)::DOUBLE / b.monthly_limit::DOUBLE - 0.75))
           END AS budget_part,
           least(100.0, 4.0 * ss.savings_rate) AS saving_part,
           CASE WHEN cons.n_days = 1 THEN 100.0 ELSE 100.0 - 25.0 * least(cons.sd / greatest(cons.mean, 1e-6), 2.0)
           END AS consistency_part
    FROM profiles p LEFT JOIN cons ON cons.user_id = p.id LEFT JOIN ms ON ms.user_id = p.id
    LEFT JOIN budgets b ON b.user_id = p.id LEFT JOIN ss ON ss.user_id = p.id
),
scored AS (SELECT *, CASE WHEN n_days IS NULL THEN 50
                          ELSE round_even(0.40 * budget_part + 0.35 * saving_part + 0.25 * consistency_part, 0) END::INTEGER
                     AS score FROM parts)
SELECT user_id, score,
       CASE WHEN n_days IS NULL THEN 'more_data_needed' WHEN score >= 80 THEN 'excellent' WHEN score >= 65 THEN 'good'
            WHEN score >= 50 THEN 'needs_attention' ELSE 'risky' END AS label,
       CASE WHEN n_days IS NULL THEN 50.0 ELSE round_even(budget_part, 1) END AS budget_part,
       CASE WHEN n_days IS NULL THEN 50.0 ELSE round_even(saving_part, 1) END AS saving_part,
       CASE WHEN n_days IS NULL THEN 50.0 ELSE round_even(consistency_part, 1) END AS consistency_part
FROM scored
"""

SMART_INSIGHTS = LEDGER + """
, flows AS (SELECT user_id, SUM(abs(amount)) FILTER (WHERE type = 'expense') AS spent,
                   SUM(abs(amount)) FILTER (WHERE type = 'income') AS income,
                   COUNT(*) FILTER (WHERE type = 'expense') AS n_exp, COUNT(*) FILTER (WHERE type = 'income') AS n_inc
            FROM B GROUP BY user_id),
t AS (SELECT user_id, category, SUM(abs(amount)) AS total FROM E GROUP BY ALL),
top AS (SELECT user_id, category, total FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY total DESC, category) AS r FROM t) WHERE r = 1),
ms AS (SELECT user_id, SUM(abs(amount)) AS month_spent FROM M GROUP BY user_id),
g AS (SELECT user_id, SUM(COALESCE(saved, 0)) AS saved, SUM(COALESCE(target, 0)) AS target
      FROM savings_goals GROUP BY user_id),
u AS (SELECT p.id AS user_id, flows.*, top.category AS top_cat, top.total AS top_total,
             COALESCE(ms.month_spent, 0)::DOUBLE / b.monthly_limit::DOUBLE AS u, b.monthly_limit AS lim,
             g.saved, g.target
      FROM profiles p LEFT JOIN flows ON flows.user_id = p.id LEFT JOIN top ON top.user_id = p.id
      LEFT JOIN ms ON ms.user_id = p.id LEFT JOIN budgets b ON b.user_id = p.id LEFT JOIN g ON g.user_id = p.id),
f AS (
    SELECT user_id, 0 AS o, 'add_data' AS kind, NULL::VARCHAR AS category, NULL::DOUBLE AS value FROM u
    WHERE COALESCE(n_exp, 0) + COALESCE(n_inc, 0) = 0
    UNION ALL
    SELECT user_id, 1, 'top_category', top_cat, top_total::DOUBLE FROM u WHERE n_exp > 0
    UNION ALL
    SELECT user_id, 2, CASE WHEN u > 1 THEN 'over_budget' ELSE 'near_limit' END, NULL, u FROM u
    WHERE n_exp > 0 AND lim > 0 AND u > 0.85
    UNION ALL
    SELECT user_id, 3, 'net_balance', NULL, (income - spent)::DOUBLE FROM u WHERE n_exp > 0 AND n_inc > 0
    UNION ALL
    SELECT user_id, 4, 'savings_progress', NULL, 100.0 * saved::DOUBLE / target::DOUBLE FROM u
    WHERE target > 0 AND COALESCE(n_exp, 0) + COALESCE(n_inc, 0) > 0
)
SELECT user_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY o)::INTEGER AS position, kind, category, value FROM f
"""

DUPLICATE_TRANSACTIONS = LEDGER + """
SELECT id, user_id, date, amount, category, note, dup_count FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY user_id, date, abs(amount), category, note) AS dup_count FROM B)
WHERE dup_count > 1
"""

CATEGORY_ANOMALIES = LEDGER + """
, g AS (SELECT user_id, category, COUNT(*) AS n,
               quantile_cont(abs(amount)::DOUBLE, 0.25) AS q1, quantile_cont(abs(amount)::DOUBLE, 0.75) AS q3
        FROM E GROUP BY ALL),
gu AS (SELECT *, SUM(n) OVER (PARTITION BY user_id) AS user_n, q3 + 1.5 * (q3 - q1) AS threshold FROM g)
SELECT e.id, e.user_id, e.category, e.amount, gu.threshold
FROM E e JOIN gu ON gu.user_id = e.user_id AND gu.category = e.category
WHERE gu.user_n >= 8 AND gu.n >= 4 AND gu.threshold > 0 AND abs(e.amount)::DOUBLE > gu.threshold
"""

NO_SPEND_STREAKS = LEDGER + """
, d AS (SELECT DISTINCT user_id, date FROM B),
g AS (SELECT user_id, date, date_diff('day', LAG(date) OVER (PARTITION BY user_id ORDER BY date), date) - 1 AS gap FROM d),
s AS (SELECT user_id, MAX(date) FILTER (WHERE date <= DATE '2026-03-20') AS last_past, MAX(date) AS last,
             MAX(gap) AS max_gap FROM g GROUP BY user_id)
SELECT p.id AS user_id,
       CASE WHEN s.last IS NULL THEN 0 WHEN s.last_past IS NULL THEN 366
            ELSE least(date_diff('day', s.last_past, DATE '2026-03-20'), 366) END::INTEGER AS current,
       CASE WHEN s.last IS NULL THEN 0
            ELSE greatest(0, COALESCE(s.max_gap, 0), date_diff('day', s.last, DATE '2026-03-20')) END::INTEGER AS longest
FROM profiles p LEFT JOIN s ON s.user_id = p.id
"""

RECURRENCE_PERIODS = LEDGER + """
, p AS (SELECT id, lower(recurrence) AS r,
               CASE WHEN lower(recurrence) = 'weekly' THEN date_trunc('week', date)::DATE
                    WHEN lower(recurrence) = 'yearly' THEN date_trunc('year', date)::DATE
                    ELSE date_trunc('month', date)::DATE END AS period_start
        FROM L WHERE subscription = 1)
SELECT id, period_start,
       CASE WHEN r = 'weekly' THEN period_start + INTERVAL 7 DAY
            WHEN r = 'yearly' THEN period_start + INTERVAL 1 YEAR
            ELSE period_start + INTERVAL 1 MONTH END::DATE AS period_end
FROM p
"""

MONTHLY_EQUIVALENT = LEDGER + """
SELECT id, CASE WHEN lower(recurrence) = 'weekly' THEN amount::DOUBLE * (52.0 / 12.0)
                WHEN lower(recurrence) = 'yearly' THEN amount::DOUBLE / 12.0
                ELSE amount::DOUBLE END AS monthly
FROM L WHERE subscription = 1
"""

RECURRING_SYNC = LEDGER + """
, s AS (SELECT *, CASE WHEN lower(recurrence) = 'weekly' THEN DATE '2026-03-16'
                       WHEN lower(recurrence) = 'yearly' THEN DATE '2026-01-01' ELSE DATE '2026-03-01' END AS ps,
                  CASE WHEN lower(recurrence) = 'weekly' THEN DATE '2026-03-23'
                       WHEN lower(recurrence) = 'yearly' THEN DATE '2027-01-01' ELSE DATE '2026-04-01' END AS pe
        FROM L WHERE subscription = 1 AND type = 'expense'),
k AS (SELECT user_id, recurrence, category, note, amount, MIN(ps) AS ps,
             arg_max(currency, (date, id)) AS currency,
             COUNT(*) FILTER (WHERE date >= ps AND date < pe) AS in_period
      FROM s GROUP BY user_id, recurrence, category, note, amount)
SELECT user_id, ps AS date, amount, category, currency, 1 AS subscription, recurrence, note, 'expense' AS type
FROM k WHERE in_period = 0
"""

CATEGORY_OPTIONS = """
WITH built_in AS (
    SELECT * FROM (VALUES
        ('expense', 1, 'Food'), ('expense', 2, 'Transport'), ('expense', 3, 'Rent'), ('expense', 4, 'Entertainment'),
        ('expense', 5, 'Shopping'), ('expense', 6, 'Health'), ('expense', 7, 'Sports'), ('expense', 8, 'Bills'),
        ('expense', 9, 'Cafe'), ('expense', 10, 'Education'), ('expense', 11, 'Travel'), ('expense', 12, 'Other'),
        ('income', 1, 'Salary'), ('income', 2, 'Bonus'), ('income', 3, 'Freelance'), ('income', 4, 'Investments'),
        ('income', 5, 'Gift'), ('income', 6, 'Refund'), ('income', 7, 'Other Income')) AS b(type, pos, name)
),
cand AS (
    SELECT p.id AS user_id, b.type, b.name, false AS custom, 0 AS g, b.pos, NULL::TIMESTAMPTZ AS ts
    FROM profiles p CROSS JOIN built_in b
    UNION ALL
    SELECT c.user_id, c.type, c.name, true, 1, NULL, c.created_at FROM custom_categories c
    WHERE c.type IN ('expense', 'income') AND c.user_id IN (SELECT id FROM profiles)
),
kept AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, type, lower(name)
                                                     ORDER BY g, pos NULLS FIRST, ts NULLS FIRST, name) AS k FROM cand)
         WHERE k = 1)
SELECT user_id, type, ROW_NUMBER() OVER (PARTITION BY user_id, type ORDER BY g, pos NULLS FIRST, ts NULLS FIRST, name)::INTEGER
       AS position, name, custom
FROM kept
"""

ALL_CATEGORIES = CATEGORY_OPTIONS.replace("SELECT user_id, type, ROW_NUMBER() OVER", ", opt AS (\nSELECT user_id, type, ROW_NUMBER() OVER").rstrip() + """
), f AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, name
                                                     ORDER BY CASE WHEN type = 'expense' THEN 0 ELSE 1 END, position) AS k
                        FROM opt) WHERE k = 1)
SELECT user_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY CASE WHEN type = 'expense' THEN 0 ELSE 1 END, position)::INTEGER
       AS position, name
FROM f
"""

CATEGORY_ATTRIBUTES = CATEGORY_OPTIONS.replace("SELECT user_id, type, ROW_NUMBER() OVER", ", opt AS (\nSELECT user_id, type, ROW_NUMBER() OVER").rstrip() + """
), colors AS (SELECT DISTINCT user_id, type, name, color FROM category_colors),
defaults AS (SELECT * FROM (VALUES
    ('Food', '#c0392b'), ('Transport', '#2471a3'), ('Rent', '#7d3c98'), ('Entertainment', '#d35480'),
    ('Shopping', '#b7950b'), ('Health', '#cb4335'), ('Sports', '#229954'), ('Bills', '#a04000'), ('Cafe', '#6e4b3a'),
    ('Education', '#1f618d'), ('Travel', '#148f77'), ('Other', '#707b7c'), ('Salary', '#1e8449'), ('Bonus', '#27ae60'),
    ('Freelance', '#117864'), ('Investments', '#0e6655'), ('Gift', '#58b19f'), ('Refund', '#45b39d'),
    ('Other Income', '#196f3d')) AS d(name, color))
SELECT o.user_id, o.type, o.name, COALESCE(c.color, d.color, '#707b7c') AS color, c.color IS NOT NULL AS overridden
FROM opt o LEFT JOIN colors c ON c.user_id = o.user_id AND c.type = o.type AND c.name = o.name
LEFT JOIN defaults d ON d.name = o.name
"""

LOCALIZE_LABELS = LEDGER + """
, cats AS (SELECT DISTINCT category FROM L),
tr AS (SELECT * FROM (VALUES
    ('Food', 'Їжа', 'Essen'), ('Transport', 'Транспорт', 'Transport'), ('Rent', 'Оренда', 'Miete'),
    ('Entertainment', 'Розваги', 'Unterhaltung'), ('Shopping', 'Покупки', 'Shopping'),
    ('Health', 'Здоров''я', 'Gesundheit'), ('Sports', 'Спорт', 'Sport'), ('Bills', 'Рахунки', 'Rechnungen'),
    ('Cafe', 'Кафе', 'Café'), ('Education', 'Освіта', 'Bildung'), ('Travel', 'Подорожі', 'Reisen'),
    ('Other', 'Інше', 'Sonstiges'), ('Salary', 'Зарплата', 'Gehalt'), ('Bonus', 'Бонус', 'Bonus'),
    ('Freelance', 'Фриланс', 'Freelance'), ('Investments', 'Інвестиції', 'Investitionen'),
    ('Gift', 'Подарунок', 'Geschenk'), ('Refund', 'Повернення', 'Rückerstattung'),
    ('Other Income', 'Інший дохід', 'Sonstige Einnahmen')) AS t(name, uk, de))
SELECT category, 'en' AS lang, category AS label FROM cats
UNION ALL SELECT category, 'uk', COALESCE(uk, category) FROM cats LEFT JOIN tr ON tr.name = cats.category
UNION ALL SELECT category, 'de', COALESCE(de, category) FROM cats LEFT JOIN tr ON tr.name = cats.category
"""

BUDGET_CHANGES_APPLY = """
WITH ch AS (
    SELECT *, round_even(amount * COALESCE(r.rate, 1::DECIMAL(18,10)), 2)::DECIMAL(18,2) AS eur
    FROM (SELECT *, CASE WHEN trim(COALESCE(currency, '')) = '' THEN 'EUR' ELSE currency END AS cur
          FROM setting_changes WHERE amount IS NOT NULL AND amount >= 0) c
    LEFT JOIN (VALUES ('EUR', 1::DECIMAL(18,10)), ('USD', 0.93::DECIMAL(18,10)), ('UAH', 0.02::DECIMAL(18,10)))
         AS r(code, rate) ON r.code = c.cur
),
o_new AS (SELECT user_id, arg_max(eur, change_id) AS lim FROM ch WHERE kind = 'monthly_limit' GROUP BY user_id),
c_new AS (SELECT user_id, name AS category, arg_max(eur, change_id) AS lim FROM ch
          WHERE kind = 'category_limit' AND name IS NOT NULL AND trim(name) <> '' GROUP BY ALL),
c_old AS (SELECT * FROM category_budgets WHERE category IS NOT NULL AND monthly_limit IS NOT NULL)
SELECT COALESCE(b.user_id, o_new.user_id) AS user_id, NULL::VARCHAR AS category,
       CASE WHEN o_new.lim IS NOT NULL THEN o_new.lim ELSE b.monthly_limit END::DECIMAL(18,2) AS monthly_limit
FROM budgets b FULL OUTER JOIN o_new ON o_new.user_id = b.user_id
UNION ALL
SELECT COALESCE(c_old.user_id, c_new.user_id), COALESCE(c_old.category, c_new.category),
       COALESCE(c_new.lim, c_old.monthly_limit)::DECIMAL(18,2)
FROM c_old FULL OUTER JOIN c_new ON c_new.user_id = c_old.user_id AND c_new.category = c_old.category
"""

FX_RATES_REFRESH = """
WITH p AS (SELECT *, fetched_at::DATE AS rate_date FROM rate_payloads),
latest AS (SELECT rate_date, provider, base, arg_max(payload, (fetched_at, payload_id)) AS payload
           FROM p GROUP BY ALL),
days AS (SELECT DISTINCT rate_date FROM p),
a AS (SELECT rate_date, base, q.quote,
             TRY_CAST(json_extract(payload, '$.rates.' || q.quote) AS DOUBLE) AS rate_a
      FROM latest CROSS JOIN (VALUES ('EUR'), ('USD')) AS q(quote)
      WHERE provider = 'provider_a' AND json_valid(payload) AND q.quote <> base
        AND json_type(payload) = 'OBJECT'),
b_rows AS (SELECT rate_date, unnest(json_extract(payload, '$[*]')) AS r FROM latest
           WHERE provider = 'provider_b' AND json_valid(payload) AND json_type(payload) = 'ARRAY'),
b AS (SELECT rate_date,
             last(TRY_CAST(json_extract(r, '$.rate') AS DOUBLE)) FILTER (WHERE json_extract_string(r, '$.cc') = 'EUR')
                 AS eur_uah,
             last(TRY_CAST(json_extract(r, '$.rate') AS DOUBLE)) FILTER (WHERE json_extract_string(r, '$.cc') = 'USD')
                 AS usd_uah
      FROM b_rows GROUP BY rate_date),
bq AS (SELECT rate_date, x.base, x.quote, x.rate_b FROM b,
       LATERAL (VALUES ('EUR', 'UAH', eur_uah), ('USD', 'UAH', usd_uah), ('UAH', 'EUR', 1.0 / eur_uah),
                       ('UAH', 'USD', 1.0 / usd_uah)) AS x(base, quote, rate_b)
       WHERE eur_uah <> 0 AND usd_uah <> 0),
grid AS (SELECT rate_date, x.c AS base, y.c AS quote FROM days
         CROSS JOIN (VALUES ('EUR'), ('USD'), ('UAH')) AS x(c) CROSS JOIN (VALUES ('EUR'), ('USD'), ('UAH')) AS y(c)),
fb AS (SELECT * FROM (VALUES ('EUR', 'USD', 1.08), ('EUR', 'UAH', 50.0), ('USD', 'EUR', 0.93), ('USD', 'UAH', 43.0),
                             ('UAH', 'EUR', 0.02), ('UAH', 'USD', 0.023)) AS f(base, quote, rate))
SELECT g.rate_date, g.base, g.quote,
       round_even(CASE WHEN g.base = g.quote THEN 1.0 ELSE COALESCE(bq.rate_b, a.rate_a, fb.rate) END::DECIMAL(38,18), 10)
           ::DECIMAL(18,10) AS rate
FROM grid g
LEFT JOIN a ON a.rate_date = g.rate_date AND a.base = g.base AND a.quote = g.quote
LEFT JOIN bq ON bq.rate_date = g.rate_date AND bq.base = g.base AND bq.quote = g.quote
LEFT JOIN fb ON fb.base = g.base AND fb.quote = g.quote
"""

FX_PAIR_QUOTES = FX_RATES_REFRESH.replace("SELECT g.rate_date, g.base, g.quote,", ", rates AS (\nSELECT g.rate_date, g.base, g.quote,").rstrip() + """
)
SELECT rate_date, base || '/' || quote AS pair, COALESCE(round_even(rate, 4), 0)::DECIMAL(18,4) AS quote FROM rates
WHERE (base, quote) IN (('EUR', 'USD'), ('EUR', 'UAH'), ('USD', 'UAH'))
"""

RECURRING_BACKFILL = LEDGER + """
, s AS (SELECT *, lower(recurrence) IN ('weekly') AS wk, lower(recurrence) = 'yearly' AS yr
        FROM L WHERE subscription = 1 AND type = 'expense'),
k AS (SELECT user_id, recurrence, category, note, amount, bool_or(wk) AS wk, bool_or(yr) AS yr,
             arg_max(currency, (date, id)) AS currency,
             MAX(date) FILTER (WHERE date <= DATE '2026-03-20') AS last_past
      FROM s GROUP BY user_id, recurrence, category, note, amount),
kp AS (SELECT *, CASE WHEN wk THEN DATE '2026-03-16' WHEN yr THEN DATE '2026-01-01' ELSE DATE '2026-03-01' END AS cur,
              CASE WHEN wk THEN INTERVAL 7 DAY WHEN yr THEN INTERVAL 12 MONTH ELSE INTERVAL 1 MONTH END AS step
       FROM k),
kf AS (SELECT *, CASE WHEN last_past IS NULL THEN cur
                      WHEN wk THEN (date_trunc('week', last_past) + INTERVAL 7 DAY)::DATE
                      WHEN yr THEN (date_trunc('year', last_past) + INTERVAL 1 YEAR)::DATE
                      ELSE (date_trunc('month', last_past) + INTERVAL 1 MONTH)::DATE END AS first
       FROM kp),
steps AS (SELECT kf.*, unnest(generate_series(first::TIMESTAMP, cur::TIMESTAMP, step))::DATE AS period
          FROM kf WHERE first <= cur),
taken AS (SELECT DISTINCT s.user_id, s.recurrence, s.category, s.note, s.amount, kp.cur
          FROM s JOIN kp USING (user_id, recurrence, category, note, amount)
          WHERE s.date >= kp.cur AND s.date < (kp.cur + kp.step)::DATE)
SELECT st.user_id, st.period AS date, st.amount, st.category, st.currency, 1 AS subscription, st.recurrence, st.note,
       'expense' AS type
FROM steps st
WHERE st.period < st.cur OR NOT EXISTS (
    SELECT 1 FROM taken t WHERE t.user_id = st.user_id AND t.recurrence = st.recurrence AND t.category = st.category
                              AND t.note = st.note AND t.amount = st.amount)
"""

# Queries stated here, by registered name.
BY_QUERY = {
    "monthly_totals": MONTHLY_TOTALS,
    "monthly_category_totals": MONTHLY_CATEGORY_TOTALS,
    "category_totals": CATEGORY_TOTALS,
    "weekday_totals": WEEKDAY_TOTALS,
    "daily_calendar": DAILY_CALENDAR,
    "active_months": ACTIVE_MONTHS,
    "cashflow_kpis": CASHFLOW_KPIS,
    "month_forecast": MONTH_FORECAST,
    "category_share": CATEGORY_SHARE,
    "category_pareto": CATEGORY_PARETO,
    "pareto_cutoff": PARETO_CUTOFF,
    "top_category": TOP_CATEGORY,
    "date_range_presets": DATE_RANGE_PRESETS,
    "ledger_filter": LEDGER_FILTER,
    "money_format": MONEY_FORMAT,
    "convert_from_base": CONVERT_FROM_BASE,
    "recurrence_periods": RECURRENCE_PERIODS,
    "monthly_equivalent": MONTHLY_EQUIVALENT,
    "recurring_backfill": RECURRING_BACKFILL,
    "category_options": CATEGORY_OPTIONS,
    "all_categories": ALL_CATEGORIES,
    "category_attributes": CATEGORY_ATTRIBUTES,
    "localize_labels": LOCALIZE_LABELS,
    "budget_changes_apply": BUDGET_CHANGES_APPLY,
}
