SELECT * FROM {{standard_candidates}} WHERE nearness = 1 AND distance <= 3
