-- Codes with two or more distinct names, names sorted in binary order.
SELECT currency_cd,
       COUNT(DISTINCT currency_name) AS name_count,
       list_sort(list(DISTINCT currency_name)) AS names
FROM dict_currency
GROUP BY currency_cd
HAVING COUNT(DISTINCT currency_name) >= 2
