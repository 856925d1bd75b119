-- Monthly spreads and volumes of each term's newest issue and of its older ones.
WITH issues AS (
  SELECT cusip, auction_date, govt_curve, upper(a.security_type) AS security_type, security_term
  FROM treasury_auctions a
  WHERE cusip IS NOT NULL AND auction_date IS NOT NULL AND govt_curve IS NOT NULL
    AND a.security_type IS NOT NULL AND security_term IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY cusip ORDER BY auction_date, govt_curve, upper(a.security_type), security_term
  ) = 1
),
quotes AS (
  SELECT *, NOT EXISTS (
      SELECT 1 FROM issues newer
      WHERE newer.govt_curve = i.govt_curve AND newer.security_type = i.security_type
        AND newer.security_term = i.security_term
        AND newer.auction_date > i.auction_date AND newer.auction_date <= p.date
    ) AS on_the_run
  FROM (SELECT DISTINCT * FROM treasury_prices) p JOIN issues i USING (cusip)
  WHERE p.date >= i.auction_date
)
SELECT govt_curve, security_type, security_term, last_day(date) AS month_end, on_the_run,
  count(*) AS quote_count,
  avg(ask - bid) FILTER (isfinite(bid) AND isfinite(ask) AND bid > 0 AND bid <= ask) AS mean_spread,
  avg(volume) AS mean_volume
FROM quotes GROUP BY ALL
