SELECT *
FROM managers
WHERE recorded_at BETWEEN TIMESTAMP '2023-10-24 00:00:00' AND TIMESTAMP '2023-10-24 14:35:36.784'
