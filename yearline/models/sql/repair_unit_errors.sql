WITH flanked AS (
  SELECT *, lag(gdp_value) OVER series AS earlier, lead(gdp_value) OVER series AS later,
    (year::DOUBLE - lag(year) OVER series)
      / (lead(year::DOUBLE) OVER series - lag(year) OVER series) AS part
  FROM observations
  WINDOW series AS (PARTITION BY country_code, indicator_code ORDER BY year)
  QUALIFY abs(sign(earlier) + sign(gdp_value) + sign(later)) = 3
    AND later / earlier BETWEEN 0.4 AND 2.5
),
shifted AS (
  SELECT *, earlier * pow(later / earlier, part) AS expected_value,
    try(CAST(round(log10(abs(expected_value)) - log10(abs(gdp_value))) AS INT)) AS power_of_ten,
    gdp_value * pow(10, power_of_ten / 2) * pow(10, power_of_ten / 2) AS corrected_value,
    CASE WHEN abs(power_of_ten) = 1 THEN sqrt(2) ELSE 2 END + 1e-9 AS tolerance
  FROM flanked
)
SELECT country_code, indicator_code, year, gdp_value, expected_value, power_of_ten, corrected_value
FROM shifted
WHERE power_of_ten <> 0 AND later / earlier BETWEEN 1 / tolerance AND tolerance
  AND corrected_value / expected_value BETWEEN 1 / tolerance AND tolerance
