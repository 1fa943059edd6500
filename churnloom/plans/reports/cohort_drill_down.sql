-- uses: cohort_segments
SELECT * FROM cohort_segments WHERE SegmentType IN ('By Industry', 'By Plan Tier', 'By Referral Source')
