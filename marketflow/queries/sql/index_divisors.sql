-- uses: members
SELECT DISTINCT index_name, members_total, base_worth, divisor FROM members
