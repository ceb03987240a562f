"""The retail model as DataFrame plans: silver, gold, metrics, reports and audits."""
