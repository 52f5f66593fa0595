"""Column expressions shared by the operators: keys, money, calendar, price text, HTML fields."""
