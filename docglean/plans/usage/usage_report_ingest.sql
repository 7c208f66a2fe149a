-- uses: usage
SELECT report_id, line_pos, account_id, function_name, runs AS run_count, credits AS total_credits,
       problem
FROM report_lines
