SELECT gh_code FROM gh_construction GROUP BY gh_code HAVING count(gh_code) = 1
