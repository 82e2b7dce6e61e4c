SELECT province, unnest(distributors) AS distributor_id
FROM (VALUES ('Western', ['DIST_W_01', 'DIST_W_02', 'DIST_W_03']),
             ('Central', ['DIST_C_01', 'DIST_C_02', 'DIST_C_03']),
             ('North-Western', ['DIST_NW_01', 'DIST_NW_02']),
             ('Southern', ['DIST_S_01', 'DIST_S_02'])) served(province, distributors)
