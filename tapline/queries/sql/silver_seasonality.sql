SELECT distributor_id, year, month, spelling AS seasonality_index, score AS seasonality_score
FROM distributor_seasonality s
JOIN (VALUES ('Highly Favorable', 'Highly Favorable', 1.3e0),
             ('Favorable', 'Favorable', 1.15e0),
             ('Moderate', 'Moderate', 1e0),
             ('Un-Favorable', 'Un-Favorable', 0.8e0),
             ('Unfavorable', 'Un-Favorable', 0.8e0)) known(label, spelling, score)
  ON label = s.seasonality_index
