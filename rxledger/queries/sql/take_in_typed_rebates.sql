-- The fact with the entries of the five known rebate types deducted on top, and split by type and payer.
-- uses: fct_brand_revenue
WITH extended AS (
    SELECT *
    FROM fct_brand_revenue AS fact, LATERAL (
        SELECT coalesce(sum(rebate_amount), 0) AS further,
               coalesce(sum(rebate_amount) FILTER (rebate_type = 'govt'), 0) AS govt_rebates_delivered,
               coalesce(sum(rebate_amount) FILTER (rebate_type = 'commercial'), 0) AS commercial_rebates_delivered,
               coalesce(sum(rebate_amount) FILTER (rebate_type = 'copay'), 0) AS copay_rebate_amount,
               coalesce(sum(rebate_amount) FILTER (rebate_type = 'outcomes'), 0) AS outcomes_rebate_amount,
               coalesce(sum(rebate_amount) FILTER (rebate_type = 'listing_fee'), 0) AS listing_fee_rebate_amount,
               coalesce(sum(rebate_amount) FILTER (payer_category = 'private insurer'), 0) AS rebates_to_private_insurer,
               coalesce(sum(rebate_amount) FILTER (payer_category = 'public plan'), 0) AS rebates_to_public_plan,
               coalesce(sum(rebate_amount) FILTER (payer_category = 'hospital group'), 0) AS rebates_to_hospital_group,
               coalesce(sum(rebate_amount) FILTER (payer_category = 'employer fund'), 0) AS rebates_to_employer_fund,
               coalesce(sum(rebate_amount) FILTER (payer_category = 'établissement mutuel'), 0)
                   AS rebates_to_etablissement_mutuel
        FROM raw_rebates_typed AS typed
        WHERE typed.sale_id = fact.sale_id AND rebate_type IN ('govt', 'commercial', 'copay', 'outcomes', 'listing_fee')
    )
)
SELECT * EXCLUDE (further) REPLACE (
    govt_rebate_amount + govt_rebates_delivered AS govt_rebate_amount,
    commercial_rebate_amount + commercial_rebates_delivered AS commercial_rebate_amount,
    total_deductions + further AS total_deductions,
    net_revenue - further AS net_revenue,
    round(((net_revenue - further) * 100)::HUGEINT * 100000 // nullif((gross_revenue * 100::HUGEINT)::HUGEINT, 0), -1)
        / 1000 AS net_revenue_margin_pct
)
FROM extended
