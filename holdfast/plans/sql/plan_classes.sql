-- with: plan_names
SELECT plan, plan_norm, membership_rows FROM plan_names
