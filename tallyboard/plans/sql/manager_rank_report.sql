SELECT m.*, r.rank_no, l.rank_no AS rank_no_right, l.rank_title
FROM managers m
JOIN manager_ranks r ON r.id = m.id
JOIN rank_levels l ON l.rank_no = m.id
