-- The rate at which estimates were billed, applied to the cost that rests on estimates.
SELECT advertiser_id, category, count(*) FILTER (priced) AS compared_count,
       sum(airing_cost) FILTER (priced)::DOUBLE / sum(airing_estimated_value) FILTER (priced)
           AS billed_per_estimate,
       coalesce(sum(cost) FILTER (airing_cost = 0), 0)::DECIMAL(28, 2) AS fallback_cost,
       fallback_cost * billed_per_estimate AS expected_bill
FROM (SELECT *, airing_cost > 0 AND airing_estimated_value > 0 AS priced FROM ${category_airings})
WHERE airing_date IS NOT NULL
GROUP BY advertiser_id, category
