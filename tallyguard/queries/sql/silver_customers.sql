SELECT * EXCLUDE (precedence, unreadable) FROM customer_deliveries WHERE precedence = 1
