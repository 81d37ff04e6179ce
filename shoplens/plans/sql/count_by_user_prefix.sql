-- Reviews and distinct users of seeded test accounts.
SELECT count(*) FILTER (WHERE starts_with(user_id, 'cust')) AS n_reviews,
       count(DISTINCT user_id) FILTER (WHERE starts_with(user_id, 'cust')) AS n_users
FROM reviews
