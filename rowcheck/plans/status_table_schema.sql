-- Columns of the driver status table in order.
SELECT * FROM (VALUES (1, 'driver', 'string'), (2, 'age', 'int'), (3, 'years_driving', 'int'), (4, 'state', 'string'), (5, 'phone_number', 'string'), (6, 'valid_us_state', 'string'), (7, 'valid_us_state_abv', 'string'), (8, 'num_driver_entries', 'bigint'), (9, 'age_validity_passed_dq_check', 'boolean'), (10, 'driver_completeness_passed_dq_check', 'boolean'), (11, 'driver_uniqueness_passed_dq_check', 'boolean'), (12, 'phone_number_completeness_passed_dq_check', 'boolean'), (13, 'phone_number_validity_passed_dq_check', 'boolean'), (14, 'state_completeness_passed_dq_check', 'boolean'), (15, 'state_validity_passed_dq_check', 'boolean'), (16, 'years_driving_validity_passed_dq_check', 'boolean')) t(ordinal, col_name, data_type)
