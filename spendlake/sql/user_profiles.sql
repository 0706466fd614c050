-- Every user with their optional profile.
SELECT u.user_id, u.email, u.created_at, p.first_name, p.last_name, p.monthly_income, p.savings_goal_amount,
       p.savings_goal_date, p.debt_payoff_goal, p.preferred_currency, p.profile_photo_url, p.updated_at
FROM app_users u LEFT JOIN user_profiles p ON p.user_id = u.user_id
