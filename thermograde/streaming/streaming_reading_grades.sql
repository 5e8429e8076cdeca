-- Final content of the streaming grades: one row per live graded step.
-- requires: reading_grades
SELECT step_id, criticality_numeric, criticality, t_over_max_excess FROM reading_grades
