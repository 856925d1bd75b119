-- The level, skew and curvature of every smile that has an at-the-money quote.
SELECT govt_curve, date, expiry, tenor, vols['ATM'] AS atm_vol,
  round(vols['ATM+25'] - vols['ATM-25'], 6) AS skew_25,
  round((vols['ATM+25'] + vols['ATM-25']) / 2 - atm_vol, 6) AS curvature_25,
  round(vols['ATM+50'] - vols['ATM-50'], 6) AS skew_50,
  round((vols['ATM+50'] + vols['ATM-50']) / 2 - atm_vol, 6) AS curvature_50
FROM (
  SELECT govt_curve, date, expiry, tenor, map_from_entries(list((strike, vol))) AS vols
  FROM normal_vols GROUP BY ALL
)
WHERE atm_vol IS NOT NULL
