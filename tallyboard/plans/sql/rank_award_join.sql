SELECT r.*, a.rank_no AS rank_no_right, a.award_name
FROM manager_ranks r JOIN rank_awards a ON r.rank_no <= a.rank_no
