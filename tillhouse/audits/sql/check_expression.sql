SELECT * FROM rule_breaches
