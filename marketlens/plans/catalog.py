"""The business reports published together, with their default parameters."""

from __future__ import annotations

from marketlens.operators import (baskets, customers, forecasts, fulfilment, geography, models, payments, quality,
                                  reviews, sales, scorecards, sellers, sites, sketches)

#: Report name -> report function, in publishing order.
PUBLISHED_REPORTS = {
    "table_row_counts": sales.table_row_counts,
    "orders_by_status": sales.orders_by_status,
    "unique_customers_sellers": sales.unique_customers_sellers,
    "sales_totals": sales.sales_totals,
    "orders_by_state": sales.orders_by_state,
    "orders_by_payment_type": payments.orders_by_payment_type,
    "top_sellers_by_revenue": sellers.top_sellers_by_revenue,
    "orders_without_reviews": reviews.orders_without_reviews,
    "top_categories_by_revenue": sellers.top_categories_by_revenue,
    "top_customers_by_orders": customers.top_customers_by_orders,
    "top_rated_products": reviews.top_rated_products,
    "monthly_revenue": sales.monthly_revenue,
    "top_sellers_by_category_count": sellers.top_sellers_by_category_count,
    "multi_payment_customers": payments.multi_payment_customers,
    "customer_spend_rank": customers.customer_spend_rank,
    "monthly_revenue_growth": sales.monthly_revenue_growth,
    "top_sellers_per_category": sellers.top_sellers_per_category,
    "customer_first_order": customers.customer_first_order,
    "multi_product_seller_orders": sellers.multi_product_seller_orders,
    "aov_by_state_month": sales.aov_by_state_month,
    "multi_seller_category_customers": customers.multi_seller_category_customers,
    "monthly_orders_by_payment_type": payments.monthly_orders_by_payment_type,
    "product_cancellation_rate": fulfilment.product_cancellation_rate,
    "on_time_review_score_by_category": reviews.on_time_review_score_by_category,
    "repeat_customer_seller_pairs": customers.repeat_customer_seller_pairs,
    "wide_portfolio_sellers": sellers.wide_portfolio_sellers,
    "delivery_vs_estimate_by_state": fulfilment.delivery_vs_estimate_by_state,
    "price_over_freight_orders": sellers.price_over_freight_orders,
    "monthly_sales_by_state": sales.monthly_sales_by_state,
    "new_customers_by_month": customers.new_customers_by_month,
    "seller_review_rank": reviews.seller_review_rank,
    "monthly_orders_by_status": sales.monthly_orders_by_status,
    "aov_trend_by_state": sales.aov_trend_by_state,
    "payment_diversity": payments.payment_diversity,
    "high_quality_products": reviews.high_quality_products,
    "delivery_time_by_weekday": fulfilment.delivery_time_by_weekday,
    "seller_late_rate": fulfilment.seller_late_rate,
    "new_customers_by_state_month": customers.new_customers_by_state_month,
    "time_to_first_review": reviews.time_to_first_review,
    "top_product_per_month": reviews.top_product_per_month,
    "delivery_time_by_seller": fulfilment.delivery_time_by_seller,
    "cohort_lifetime_value": customers.cohort_lifetime_value,
    "customer_retention": customers.customer_retention,
    "high_aov_city_months": sales.high_aov_city_months,
    "loyalty_tiers": customers.loyalty_tiers,
}

#: Every report that takes only the tables, by name: the published ones plus
#: the wide scorecards, geography, sketches, prediction models and trend
#: reports.
ALL_REPORTS = {
    **PUBLISHED_REPORTS,
    "sales_cube": sales.sales_cube,
    "daily_open_orders": fulfilment.daily_open_orders,
    "customer_product_recommendations": baskets.customer_product_recommendations,
    "category_demand_forecast": forecasts.category_demand_forecast,
    "distribution_centre_sites": sites.distribution_centre_sites,
    "category_monthly_revenue": sales.category_monthly_revenue,
    "review_answer_delay": reviews.review_answer_delay,
    "seller_lateness_review_gap": reviews.seller_lateness_review_gap,
    "review_text_presence": reviews.review_text_presence,
    "seller_review_reply_speed": reviews.seller_review_reply_speed,
    "review_rate_by_lateness": reviews.review_rate_by_lateness,
    "repeat_purchase_interval": customers.repeat_purchase_interval,
    "seller_activity_churn": sellers.seller_activity_churn,
    "category_price_bands": sellers.category_price_bands,
    "freight_by_product_size": fulfilment.freight_by_product_size,
    "state_pair_delivery_trend": fulfilment.state_pair_delivery_trend,
    "seller_shipping_limit_compliance": fulfilment.seller_shipping_limit_compliance,
    "seller_handoff_trend": fulfilment.seller_handoff_trend,
    "approval_delay_by_payment_type": fulfilment.approval_delay_by_payment_type,
    "delivery_stage_breakdown": fulfilment.delivery_stage_breakdown,
    "top_categories_by_state": sellers.top_categories_by_state,
    "installments_profile": payments.installments_profile,
    "installment_uptake_by_category": payments.installment_uptake_by_category,
    "monthly_kpi_dashboard": scorecards.monthly_kpi_dashboard,
    "seller_scorecard": scorecards.seller_scorecard,
    "category_performance_report": scorecards.category_performance_report,
    "customer_360": scorecards.customer_360,
    "state_delivery_report": scorecards.state_delivery_report,
    "cohort_retention_matrix": scorecards.cohort_retention_matrix,
    "payment_reconciliation": scorecards.payment_reconciliation,
    "seller_customer_state_flows": scorecards.seller_customer_state_flows,
    "zip_code_centroids": geography.zip_code_centroids,
    "order_shipping_distance": geography.order_shipping_distance,
    "freight_by_distance_band": geography.freight_by_distance_band,
    "approx_distinct_buyers_by_month": sketches.approx_distinct_buyers_by_month,
    "delivery_days_quantiles": sketches.delivery_days_quantiles,
    "heavy_hitter_products": sketches.heavy_hitter_products,
    "late_delivery_risk_model": models.late_delivery_risk_model,
    "review_score_model": models.review_score_model,
    "primary_key_audit": quality.primary_key_audit,
    "column_constraint_audit": quality.column_constraint_audit,
    "foreign_key_audit": quality.foreign_key_audit,
    "duplicate_review_ids": quality.duplicate_review_ids,
}
