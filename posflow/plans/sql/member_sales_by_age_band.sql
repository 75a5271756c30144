-- Sales of master members by sex and birth decade.
SELECT m.sex, m.birthyear - ((m.birthyear % 10) + 10) % 10 AS birth_decade,
       sum(p.amount) AS amount, count(*) AS lines, count(DISTINCT p.member) AS members
FROM pos_lines p JOIN member_master m ON p.member = m.member_code
GROUP BY 1, 2
