-- The five studied holidays and the extracts that cover the days before them.
SELECT * FROM (VALUES
  ('Lunar New Year', 'prior_lunar'),
  ('dragon', 'prior_dragon'),
  ('moon', 'prior_moon'),
  ('New Year', 'prior_new_year'),
  ('national', 'prior_national')
) AS t(holiday_name, extract_name)
