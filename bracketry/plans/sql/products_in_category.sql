-- Rows of category 'gelato ' ignoring case and trailing spaces.
SELECT * FROM product WHERE lower(rtrim(category, ' ')) = lower(rtrim('gelato ', ' '))
