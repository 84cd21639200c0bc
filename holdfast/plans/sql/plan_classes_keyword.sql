-- with: plan_names
SELECT plan, keyword_class, plan_norm, keyword_class = plan_norm AS agrees, membership_rows FROM plan_names
