-- uses: usage
WITH dated AS (
    SELECT * REPLACE (date_trunc('month', usage_month)::DATE AS usage_month)
    FROM report_lines
    WHERE problem IS NULL AND usage_month IS NOT NULL
),
months AS (
    SELECT function_name, usage_month, count(DISTINCT account_id) AS accounts,
           count(DISTINCT account_id) FILTER (usage_month = first_month) AS new_accounts,
           sum(runs)::BIGINT AS runs, sum(credits) AS credits
    FROM (
        SELECT *, min(usage_month) OVER (PARTITION BY function_name, account_id) AS first_month
        FROM dated)
    GROUP BY function_name, usage_month
)
SELECT this.*, (this.runs - earlier.runs) / nullif(earlier.runs, 0) AS runs_growth
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.function_name = this.function_name
    AND earlier.usage_month = this.usage_month - INTERVAL 1 MONTH
